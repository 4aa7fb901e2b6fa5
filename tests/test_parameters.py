"""Tests for chart and listing parameters and the resulting physical plans."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute_force import run_equivalent_sql
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    create_table_df,
    get_physical_plan,
)
from tourledger.analytics import charts, link_charts, lookups, requests, standings
from tourledger.analytics.charts import ChartView
from tourledger.ingest.worklists import SeasonRange
from tourledger.jobs.refresh import refresh_rankings
from tourledger.operators import joins
from tourledger.operators.throttle import RateLimit
from tourledger.plans.catalog import discover_queries
from tourledger.plans.inputs import AS_OF, load
from tourledger.sources.tables import (
    PLAYERS,
    RANKINGS,
    STORED_TABLES,
    TOURNAMENTS,
    WEB_REQUESTS,
)


@pytest.mark.parametrize(
    "call",
    [
        lambda df: ChartView(ranking_type="mixed"),
        lambda df: ChartView(date_range="2Y"),
        lambda df: ChartView(title_types=["GS"]),
        lambda df: SeasonRange(2021, 2020),
        lambda df: SeasonRange(2020, 2021, []),
        lambda df: SeasonRange(2020, 2021, ["cup"]),
        lambda df: RateLimit(limit=0),
        lambda df: RateLimit(window=timedelta(0)),
        lambda df: lookups.search_players(df, ""),
        lambda df: lookups.search_players(df, "(unclosed"),
        lambda df: lookups.filter_players(df, limit=501),
        lambda df: standings.earliest_rankings(df, limit=5001),
        lambda df: standings.latest_standings(df, ["mixed"]),
        lambda df: refresh_rankings(None, df, ["mixed"]),
    ],
)
def test_invalid_parameters_fail_fast(spark, call):
    with pytest.raises(ValueError):
        call(PLAYERS.empty(spark))


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (
            ChartView(player_ids=["a"]),
            {"2024-07-01": ["on the day"], "2024-07-15": ["big", "small"]},
        ),
        (ChartView(player_ids=["a"], date_range="1Y"), {"2024-07-15": []}),
        (
            ChartView(player_ids=["a"], title_types=["fu"]),
            {"2024-07-01": [], "2024-07-15": ["small"]},
        ),
        (
            ChartView(player_ids=["a"], metric="points"),
            {"2024-07-01": ["on the day"], "2024-07-08": ["small"]},
        ),
        (
            ChartView(axis="age", date_range="YTD", title_types=[]),
            {"2024-07-01": [], "2024-07-15": []},
        ),
        (ChartView(player_ids=[]), {}),
    ],
)
def test_titles_attach_only_within_displayed_series(spark, view, expected):
    weeks = [
        ("a", "2024-07-01", 9, 10),
        ("a", "2024-07-08", None, 20),
        ("a", "2024-07-15", 7, None),
        ("b", "2024-07-22", 1, 1),
    ]
    finals = [
        ("too early", "ch", "06-30"),
        ("on the day", "ch", "07-01"),
        ("small", "fu", "07-07"),
        ("big", "gs", "07-14"),
    ]
    rankings = [
        dict(
            zip(("player_id", "week_date", "player_rank", "points"), week),
            ranking_type="singles",
        )
        for week in weeks
    ]
    tournaments = [
        {
            "tournament_name": name,
            "tournament_type": kind,
            "end_date": f"2024-{day}",
            "singles_winner_id": "a",
        }
        for name, kind, day in [*finals, ("too late", "gs", "07-16")]
    ]
    players = [{"player_id": "a", "birthdate": "2000/01/01"}, {"player_id": "b"}]
    table_dfs = (
        create_table_df(spark, table, rows)
        for table, rows in zip(STORED_TABLES, (rankings, players, tournaments))
    )
    assert {
        row["week_date"]: row["title_names"]
        for row in collect_rows(charts.career_chart(*table_dfs, view, AS_OF))
    } == expected


def test_limit_returns_top_rows_of_full_standings(spark, folders):
    limited_df = standings.latest_standings(
        RANKINGS.load(spark, folders["odd"]), ["doubles"], 5
    )
    all_rows = run_equivalent_sql(folders["odd"], "latest_standings")
    assert_same_rows(
        limited_df,
        [
            row
            for row in all_rows
            if row["ranking_type"] == "doubles" and row["place"] <= 5
        ],
    )


def test_player_and_history_lookups(spark):
    countries = {
        "d": "Kethmark",
        "c": "KETHMARK",
        "b": "Kethmark",
        "a": "Markland",
        "e": None,
    }
    players_df = create_table_df(
        spark,
        PLAYERS,
        [
            {"player_id": player_id, "country": country}
            for player_id, country in countries.items()
        ],
    )
    assert [
        row.player_id
        for row in lookups.filter_players(players_df, "mark$", True, 2).collect()
    ] == ["b", "c"]
    assert [
        row.player_id
        for row in lookups.get_players_by_ids(
            players_df, ["d", "x", "a", "d"]
        ).collect()
    ] == ["d", "a", "d"]
    rows = [
        dict(zip(RANKINGS.key, row.split()))
        for row in ("singles w2 a", "singles w1 a", "doubles w1 a", "singles w1 b")
    ]
    history_df = lookups.player_histories(
        create_table_df(spark, RANKINGS, rows), "singles", ["a"]
    )
    assert sorted((row.place, row.week_date) for row in history_df.collect()) == [
        (1, "w1"),
        (2, "w2"),
    ]


def test_share_link_round_trips(spark, folders):
    links_df = requests.parse_share_links(WEB_REQUESTS.load(spark, folders["odd"]))
    shared_df = links_df.select(
        "request_id",
        F.lit("/").alias("url_path"),
        requests.build_share_query().alias("query_string"),
    )
    assert_same_rows(requests.parse_share_links(shared_df), links_df)


def test_links_with_same_key_resolve_to_same_chart(spark, folders):
    links_df = requests.parse_share_links(WEB_REQUESTS.load(spark, folders["sample"]))
    pinned_df = links_df.withColumns(
        {"request_id": -1 - F.col("request_id"), "range_pinned": F.lit(True)}
    )
    all_links_df = links_df.union(pinned_df)
    resolved_df = link_charts.resolve_link_charts(
        all_links_df, *load(spark, folders["sample"], *STORED_TABLES), AS_OF
    )
    keyed_df = all_links_df.select(
        "request_id", requests.build_share_query().alias("key")
    ).join(resolved_df, "request_id")
    keys = [row.key for row in keyed_df.drop("request_id").distinct().collect()]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize(
    ("address", "verdict", "listing"),
    [
        ("/players?limit=0", "ok", lambda df: lookups.filter_players(df, limit=0)),
        (
            "/players?limit=-5",
            "bad_limit",
            lambda df: lookups.filter_players(df, limit=-5),
        ),
        (
            "/players?country=[",
            "bad_pattern",
            lambda df: lookups.filter_players(df, "["),
        ),
        (
            "/players/search?q=(",
            "bad_pattern",
            lambda df: lookups.search_players(df, "("),
        ),
        ("/players/search?q=(x)", "ok", lambda df: lookups.search_players(df, "(x)")),
        (
            "/rankings/stored?limit=0",
            "ok",
            lambda df: standings.earliest_rankings(df, limit=0),
        ),
        (
            "/rankings/stored?limit=0&latest_only=1",
            "ok",
            lambda df: standings.latest_standings(df, limit=0),
        ),
    ],
)
def test_request_validation_matches_listing_validation(
    spark, address, verdict, listing
):
    request_df = create_table_df(
        spark,
        WEB_REQUESTS,
        [dict(zip(("url_path", "query_string"), address.split("?")))],
    )
    input_df = create_table_df(
        spark,
        RANKINGS.with_columns(PLAYERS.columns),
        [{"ranking_type": "singles", "week_date": "w1"}],
    )
    assert requests.validate_read_requests(request_df).first().verdict == verdict
    if verdict == "ok":
        assert collect_rows(listing(input_df)) == []
    else:
        pytest.raises(ValueError, listing, input_df)


@pytest.mark.parametrize(
    "name",
    [
        "career_chart",
        "earliest_rankings",
        "season_end_standings",
        "weekly_rank_movers",
        "latest_standings",
        "publish_store",
        "upsert_tournaments",
        "stream_player_registry",
        "stream_title_markers",
        "stream_visitor_sessions",
    ],
)
def test_results_are_unchanged_above_broadcast_threshold(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        discover_queries()[name](spark, folders["odd"]),
        run_equivalent_sql(folders["odd"], name),
    )


def test_date_range_filter_is_pushed_down(spark, folders, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(week_date,2020-07-02)" in get_physical_plan(
        discover_queries()["career_series"](spark, folders["odd"])
    )


def test_title_names_are_not_aggregated_when_unused(spark, folders):
    assert "collect_list" not in get_physical_plan(
        discover_queries()["career_chart_by_age"](spark, folders["odd"])
    )


def test_chart_timeline_excludes_value_columns_and_title_lists(spark, folders):
    plan = get_physical_plan(discover_queries()["career_chart"](spark, folders["odd"]))
    scans = re.findall(r"FileScan parquet \[([^\]]*week_date[^\]]*)\]", plan)
    assert len(scans) == 2 and sum("points" in columns for columns in scans) == 1
    assert not any(
        "collect_list" in line for line in plan.splitlines() if "Window" in line
    )


def test_filters_are_pushed_down_and_columns_are_pruned(spark, folders, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    chart_plan = get_physical_plan(
        charts.career_chart(
            *load(spark, folders["odd"], *STORED_TABLES),
            ChartView(player_ids=["p1"]),
            AS_OF,
        )
    )
    assert (
        "EqualTo(ranking_type,singles)" in chart_plan
        and "EqualTo(player_id,p1)" in chart_plan
    )
    assert "next_best" not in chart_plan and "coach" not in chart_plan
    assert "EqualTo(season,2024)" in get_physical_plan(
        lookups.filter_tournaments(TOURNAMENTS.load(spark, folders["odd"]), 2024)
    )


@pytest.mark.parametrize(
    "name",
    [
        "career_chart",
        "shared_link_charts",
        "search_term_matches",
        "compared_players_head_to_head",
        "rerank_by_points",
    ],
)
def test_complex_joins_use_equi_joins_without_python_udfs(
    spark, folders, as_on_a_cluster, name
):
    plan = get_physical_plan(discover_queries()[name](spark, folders["odd"]))
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "NestedLoop",
            "EvalPython",
            "SinglePartition",
        )
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folders):
    assert "row_number(), 5000, Partial" in get_physical_plan(
        standings.earliest_rankings(RANKINGS.load(spark, folders["odd"]), limit=5000)
    )
