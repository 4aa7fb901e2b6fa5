"""Tests comparing operators with brute-force results on skewed and multi-partition data."""

import math
import random
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, apply_rate_limit
from tests.helpers import (
    assert_same_rows,
    at,
    collect_rows,
    get_physical_plan,
    create_inferred_df,
)
from tourledger.operators import graphs, joins, throttle
from tourledger.operators.joins import asof_join, lookup
from tourledger.operators.merge import keep_last, upsert
from tourledger.operators.neighbours import nearest_neighbours
from tourledger.operators.ordering import (
    add_cumulative_frequencies,
    exact_quantile,
    add_row_numbers,
    add_running_total,
    top_rows,
    collapse_value_runs,
)
from tourledger.operators.text_joins import find_similar_text_pairs, substring_join
from tourledger.operators.throttle import RateLimit, admit_requests

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df))


def test_lookup_allows_skew_join_against_aggregated_table(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"]).selectExpr(
        "count(id + count)", "max(id)"
    )
    assert tuple(joined_df.collect()[0]) == (60_000, 59_999)
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_tables_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    plans = [
        get_physical_plan(
            spark.range(100).join(joins.broadcast_if_small(spark.range(size)), "id")
        )
        for size in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_keep_last_deduplicates_hot_keys_before_shuffle(spark):
    latest_df = keep_last(
        spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2),
        ["key"],
        ["id"],
    )
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert collect_sorted_tuples(latest_df) == [(998, 0), (999, 1)]


def test_asof_join_finds_backward_and_forward_matches(spark, rng):
    series = {(rng.choice("ab"), rng.randrange(5, 40)) for _ in range(20)}
    rows = [
        (n, rng.choice("aaabc"), rng.choice([*range(45), None])) for n in range(400)
    ]
    joined_df = asof_join(
        create_inferred_df(spark, "n key day", rows),
        create_inferred_df(spark, "key day", list(series)),
        ["key"],
        "day",
    )

    def get_expected_row(n, key, day):
        days = [
            series_day
            for series_key, series_day in series
            if series_key == key and day is not None
        ]
        return (
            n,
            max((d for d in days if d <= day), default=None),
            min((d for d in days if d >= day), default=None),
        )

    assert collect_sorted_tuples(
        joined_df.selectExpr("n", "before.day AS b", "after.day AS a")
    ) == [get_expected_row(*row) for row in rows]


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark):
    existing_df = create_inferred_df(
        spark, "key value", [("a", 1), ("b", 2), ("c", None), (None, 4)]
    )
    incoming_df = create_inferred_df(
        spark,
        "key value n",
        [("a", 5, 2), ("a", 9, 1), ("c", None, 1), (None, None, 1), ("d", None, 1)],
    )
    assert set(
        map(tuple, upsert(existing_df, incoming_df, ["key"], ["n"]).collect())
    ) == {
        ("a", 5, "updated"),
        ("b", 2, "kept"),
        ("c", None, "unchanged"),
        (None, None, "updated"),
        ("d", None, "inserted"),
    }


def test_row_numbers_are_consecutive_across_partitions_and_large_ties(spark, rng):
    rows = sorted(
        (rng.choice("aaab"), rng.choice([5, 5, 5, rng.randrange(10)]), n)
        for n in range(500)
    )
    numbered_df = add_row_numbers(
        create_inferred_df(spark, "g value n", rng.sample(rows, 500)),
        ["g"],
        ["value", "n"],
        "place",
    )
    groups = groupby(rows, key=lambda row: row[0])
    assert collect_sorted_tuples(numbered_df) == [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]


def test_top_rows_keep_row_numbers_after_downstream_filter(spark):
    top_df = top_rows(spark.range(100, numPartitions=7), [F.desc("id")], 4)
    assert collect_sorted_tuples(top_df.filter("id % 2 = 0")) == [(96, 4), (98, 2)]


def test_running_total_accumulates_across_partitions(spark, rng):
    changes = [rng.randint(-5, 5) for _ in range(300)]
    totals_df = add_running_total(
        create_inferred_df(spark, "n change", list(enumerate(changes))),
        ["n"],
        "change",
        "so_far",
    )
    assert collect_sorted_tuples(totals_df) == [
        (n, change, sum(changes[:n])) for n, change in enumerate(changes)
    ]


def test_quantiles_are_exact_across_buckets(spark, rng):
    values = [rng.choice([3, rng.randrange(-400_000, 400_000)]) for _ in range(302)]
    histogram_df = (
        create_inferred_df(spark, "g value", [(1, v) for v in values])
        .groupBy("g", "value")
        .agg(F.count("*").alias("frequency"))
    )
    probabilities = (0.0, 0.1, 0.25, 0.5, 0.99, 1.0)
    quantiles = (
        add_cumulative_frequencies(histogram_df, ["g"], "value")
        .select(*(exact_quantile("value", p) for p in probabilities))
        .first()
    )
    assert list(quantiles) == pytest.approx(np.quantile(values, probabilities))


def test_value_runs_are_merged_across_partitions(spark, rng):
    rows = sorted(
        (rng.choice("aaaab"), n // 150, n, "x" if n < 300 else rng.choice("xxy"))
        for n in range(450)
    )
    expected = []
    for key, key_rows in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    assert (
        collect_sorted_tuples(
            collapse_value_runs(
                create_inferred_df(spark, "k time n name", rows),
                "k",
                "time",
                "n",
                ["name"],
            )
        )
        == expected
    )


def words(rng, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab𝒳", weights=[5, 5, 1], k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def test_substring_join_finds_each_pair_once(spark, rng):
    texts = words(rng, 80, 12)
    terms = words(rng, 80, 6)
    joined_df = substring_join(
        create_inferred_df(spark, "text", list(zip(texts))),
        "text",
        create_inferred_df(spark, "term", list(zip(terms))),
    )
    assert collect_sorted_tuples(joined_df) == [
        (text, term) for text in texts for term in terms if term in text
    ]


def test_finds_all_similar_text_pairs_in_single_large_block(spark, rng):
    texts = words(rng, 500, 13)
    pairs_df = find_similar_text_pairs(
        create_inferred_df(spark, "block text", [(1, text) for text in texts]),
        "block",
        "text",
    )
    expected = [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        collect_sorted_tuples(
            pairs_df.selectExpr(
                "least(text_a, text_b)", "greatest(text_a, text_b)", "edit_distance"
            )
        )
        == expected
    )


@pytest.mark.parametrize("limit", [1, 3, 10])
def test_rate_limit_matches_sequential_replay(spark, rng, limit):
    seconds = [
        rng.choice(
            [
                rng.randrange(2000),
                500 + rng.randrange(120),
                700,
                900 + rng.random() * 50,
            ]
        )
        for _ in range(1500)
    ]
    rows = [(n, rng.choice("aaab"), at(second)) for n, second in enumerate(seconds)]
    requests_df = create_inferred_df(spark, "request_id client_key requested_at", rows)
    window = timedelta(seconds=10)
    assert_same_rows(
        admit_requests(requests_df, RateLimit(limit, window)),
        apply_rate_limit(collect_rows(requests_df), limit, window),
    )


def test_steady_client_below_limit_is_processed_in_parallel_without_replay(
    spark, monkeypatch
):
    rows = [(n, "busy", at(n * 60 / 45)) for n in range(2000)]
    requests_df = create_inferred_df(spark, "request_id client_key requested_at", rows)
    rate_limit = RateLimit()
    monkeypatch.setattr(throttle, "_replay", lambda batches, limit, window: iter(()))
    decisions_df = admit_requests(requests_df, rate_limit)
    assert_same_rows(
        decisions_df,
        apply_rate_limit(
            collect_rows(requests_df), rate_limit.limit, rate_limit.window
        ),
    )
    assert (
        max(
            row["count"]
            for row in decisions_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(rows) / 3
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 300)]
        + [(400, 401), (401, 400), (500, 500)]
    )
    components = graphs.connected_components(
        create_inferred_df(spark, "a b", edges)
    ).groupBy("component")
    assert collect_sorted_tuples(
        components.agg(F.min("node"), F.count("*")).drop("component")
    ) == [(0, 61), (100, 200), (400, 2)]


def test_nearest_sources_break_ties_by_smallest_source_id(spark):
    edges_df = create_inferred_df(
        spark, "a b", [(n, n + 1) for n in range(8)] + [(20, 21)]
    )
    reachable_df = graphs.find_nearest_sources(
        create_inferred_df(spark, "node", [(8,), (0,), (0,)]), edges_df
    )
    assert collect_sorted_tuples(reachable_df) == [
        (n, min(n, 8 - n), 0 if n <= 4 else 8) for n in range(9)
    ]


@pytest.mark.parametrize("links_per_block", [1, 25, 10_000])
def test_graph_results_are_independent_of_block_size(
    spark, rng, settings, monkeypatch, links_per_block
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_block)})
    monkeypatch.setattr(graphs, "_BATCHES_PER_BLOCK", 1)
    edges = [tuple(rng.sample(range(150), 2)) for _ in range(130)]
    hops = np.where(np.eye(150), 0, np.inf)
    for a, b in edges:
        hops[a, b] = hops[b, a] = 1
    for via in range(150):
        hops = np.minimum(hops, hops[:, [via]] + hops[via])

    edges_df = create_inferred_df(spark, "a b", edges)
    sources = range(0, 150, 10)
    nearest_sources = (
        (node, *min((hops[node, source], source) for source in sources))
        for node in range(150)
    )
    reachable_df = graphs.find_nearest_sources(
        create_inferred_df(spark, "node", list(zip(sources))), edges_df
    )
    assert collect_sorted_tuples(reachable_df) == [
        row for row in nearest_sources if row[1] < np.inf
    ]
    components = dict(collect_sorted_tuples(graphs.connected_components(edges_df)))
    assert set(components) == {node for edge in edges for node in edge}
    assert all(
        (components[a] == components[b]) == (hops[a, b] < np.inf)
        for a, b in combinations(components, 2)
    )


def test_pagerank_matches_with_and_without_broadcast(spark, rng, monkeypatch):
    memberships_df = create_inferred_df(
        spark,
        "group_id node",
        list({(rng.randrange(30), rng.choice("aaabcdefg")) for _ in range(90)}),
    )
    broadcast_scores = collect_rows(graphs.group_pagerank(memberships_df, 3, 0.85))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(graphs.group_pagerank(memberships_df, 3, 0.85), broadcast_scores)
    assert sum(row["score"] for row in broadcast_scores) == pytest.approx(1)


def test_nearest_neighbours_are_exact_for_clustered_and_duplicate_points(spark, rng):
    def generate_vector() -> list[float]:
        scale = rng.choice([0, 0.001, 1, 1])
        return [rng.choice([0, 1, 1]) * abs(rng.gauss(0, scale)) for _ in range(3)]

    points = [(n, generate_vector()) for n in range(400)]
    neighbours_df = nearest_neighbours(
        create_inferred_df(spark, "id vector", points),
        dimensions=3,
        count=3,
        cell_size=25,
    )
    expected = [
        (n, rank, neighbour_id)
        for n, vector in points
        for rank, (_, neighbour_id) in enumerate(
            sorted(
                (math.dist(vector, other_vector), m)
                for m, other_vector in points
                if m != n
            )[:3],
            start=1,
        )
    ]
    assert collect_sorted_tuples(neighbours_df.drop("distance")) == expected
