"""Comparisons between players that appear in the same chart link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    build_career_arrays,
    count_rows_per_list,
    number_lists,
)
from tourledger.domain import CAREER_KEY, LIST_KEY
from tourledger.operators.graphs import group_pagerank, explode_pairs
from tourledger.operators.joins import lookup
from tourledger.scratch import materialize


def _build_rank_arrays(numbered_rankings: DataFrame) -> DataFrame:
    """Return each career's `first` and `last` list numbers and a dense `ranks` array with nulls for gaps."""

    def pad_preceding_gap(week: Column, index: Column) -> Column:
        gap_size = F.zeroifnull(
            week["list_no"] - F.get("weeks", index - 1)["list_no"] - 1
        )
        return F.array_append(
            F.array_repeat(F.lit(None).cast("bigint"), gap_size), week["player_rank"]
        )

    first, last = (F.element_at("weeks", index)["list_no"] for index in (1, -1))
    careers = build_career_arrays(numbered_rankings, "list_no", "player_rank")
    return careers.select(
        *CAREER_KEY,
        first.alias("first"),
        last.alias("last"),
        F.flatten(F.transform("weeks", pad_preceding_gap)).alias("ranks"),
    )


def head_to_head(links: DataFrame, rankings: DataFrame) -> DataFrame:
    """For each player pair in a parsed chart link, count the weeks both were ranked and the weeks each was ahead.

    Each pair is joined to its two careers as arrays and aggregated within the partition, so shuffles
    move one row per pair rather than one per pair and week. Player B's career bounds are joined first,
    so player A's array is sliced to the overlap, or set to null if the careers never overlap.
    """
    pair_key = ["ranking_type", "player_a", "player_b"]
    selections = links.groupBy(
        "ranking_type", F.sort_array(F.array_distinct("player_ids")).alias("ids")
    ).count()
    pairs = (
        explode_pairs(selections, "ids")
        .groupBy("ranking_type", "a", "b")
        .sum("count")
        .toDF(*pair_key, "link_count")
    )

    ranked = rankings.filter("player_id IS NOT NULL AND player_rank IS NOT NULL")
    lists = number_lists(count_rows_per_list(rankings))
    rank_arrays = materialize(
        _build_rank_arrays(ranked.join(lists, list(LIST_KEY))), "rank-tracks"
    )

    def join_career_fields(df: DataFrame, side: str, *fields: str) -> DataFrame:
        join_key = ["ranking_type", f"player_{side}"]
        careers = rank_arrays.select(*CAREER_KEY, *fields).toDF(
            *join_key, *(f"{name}_{side}" for name in fields)
        )
        return lookup(df, careers, join_key, "left")

    overlap_start = F.greatest("first_a", "first_b")
    overlap_length = F.when(
        F.isnotnull("first_b"), F.least("last_a", "last_b") - overlap_start + 1
    )
    overlap_ranks = F.when(
        overlap_length > 0,
        F.slice("ranks_a", overlap_start - F.col("first_a") + 1, overlap_length),
    )
    with_bounds = join_career_fields(pairs, "b", "first", "last")
    with_overlap = join_career_fields(
        with_bounds, "a", "first", "last", "ranks"
    ).withColumn("ranks_a", overlap_ranks)
    list_no = overlap_start + F.col("position")
    rank_a = F.col("rank_a")
    rank_b = F.get("ranks_b", list_no - F.col("first_b"))
    both_ranked = rank_a.isNotNull() & rank_b.isNotNull()
    pair_stats = (
        join_career_fields(with_overlap, "b", "ranks")
        .select("*", F.posexplode_outer("ranks_a").alias("position", "rank_a"))
        .groupBy(*pair_key, "link_count")
        .agg(
            F.count_if(both_ranked).alias("common_weeks"),
            F.count_if(rank_a < rank_b).alias("a_ahead"),
            F.count_if(rank_a > rank_b).alias("b_ahead"),
            F.max(F.when(both_ranked, list_no)).alias("list_no"),
        )
    )
    with_dates = lookup(
        pair_stats, lists.drop("is_last_list"), ["ranking_type", "list_no"], "left"
    )
    return with_dates.drop("list_no").withColumnRenamed("week_date", "last_common_week")


def comparison_pagerank(
    mentions: DataFrame, players: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for known players, weighting each edge by the number of chart links containing both."""
    known_mentions = mentions.join(players, "player_id", "left_semi").select(
        "request_id", "player_id"
    )
    return group_pagerank(
        known_mentions.toDF("group_id", "node"), iterations, damping
    ).withColumnRenamed("node", "player_id")
