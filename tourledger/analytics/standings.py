"""Analytics over full ranking lists: standings, movers, re-ranking and country strength."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    career_window,
    filter_dated_lists,
    filter_dated_rows,
    list_window,
    count_rows_per_list,
    filter_ranking_types,
    filter_to_lists,
    with_list_numbers,
    with_series_label,
)
from tourledger.domain import CAREER_KEY, LIST_KEY, validate_limit
from tourledger.functions.dates import season_of
from tourledger.operators.joins import lookup
from tourledger.operators.merge import keep_last
from tourledger.operators.ordering import (
    add_cumulative_frequencies,
    add_row_numbers,
    sum_before,
    top_per_group,
)
from tourledger.operators.partitioning import (
    repartition_by_row_count,
    repartition_across_cores,
)

DEFAULT_LISTING_ROWS = 1000
MAX_LISTING_ROWS = 5000


def latest_standings(
    rankings: DataFrame,
    ranking_types: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return each player's latest record, however old, numbered by rank within its ranking type (nulls first)."""
    validate_limit(limit, MAX_LISTING_ROWS)
    latest = keep_last(
        filter_ranking_types(rankings, ranking_types), CAREER_KEY, ["week_date"]
    )
    order_by = ["player_rank", "player_id"]
    if limit is not None:
        return top_per_group(latest, ["ranking_type"], order_by, limit)
    return add_row_numbers(latest, ["ranking_type"], order_by, "place")


def earliest_rankings(
    rankings: DataFrame,
    ranking_types: Sequence[str] | None = None,
    limit: int = DEFAULT_LISTING_ROWS,
) -> DataFrame:
    """Return the first `limit` rows of each ranking type, ordered by date and player ID.

    Row counts per list are computed first so that only the required lists are read in full.
    """
    validate_limit(limit, MAX_LISTING_ROWS)
    rankings = filter_ranking_types(rankings, ranking_types)
    list_offsets = count_rows_per_list(rankings).withColumn(
        "rows_before", sum_before("row_count", list_window())
    )
    candidates = filter_to_lists(
        rankings, list_offsets.filter(F.col("rows_before") < limit)
    )
    return top_per_group(
        candidates, ["ranking_type"], ["week_date", "player_id"], limit
    )


def week_cross_section(
    rankings: DataFrame, players: DataFrame, week_date: str
) -> DataFrame:
    """Return one week's standings with each player's place by rank and by points; a null metric gives a null place."""
    standing_columns = [*CAREER_KEY, "player_rank", "points"]
    by_rank = F.col("by_rank")
    week_rankings = rankings.filter(
        (F.col("week_date") == week_date) & F.isnotnull("player_id")
    )
    # Number both orderings in a single pass. Bitwise NOT reverses the sort order without risk of overflow.
    sort_keys = F.stack(
        F.lit(2), F.lit(True), "player_rank", F.lit(False), F.bitwise_not("points")
    )
    stacked = week_rankings.select(
        *standing_columns, sort_keys.alias("by_rank", "sort_value")
    )
    place = F.when(F.isnotnull("sort_value"), F.col("place"))
    standings = (
        add_row_numbers(
            stacked,
            ["ranking_type", "by_rank"],
            [F.asc_nulls_last("sort_value"), "player_id"],
            "place",
        )
        .groupBy(*standing_columns)
        .agg(
            F.max(F.when(by_rank, place)).alias("place_by_rank"),
            F.max(F.when(~by_rank, place)).alias("place_by_points"),
        )
    )
    return with_series_label(standings, players).select(
        *CAREER_KEY,
        "series_label",
        "player_rank",
        "points",
        F.format_number("points", 0).alias("points_label"),
        "place_by_rank",
        "place_by_points",
    )


def _with_rank_gain(df: DataFrame, period_column: str) -> DataFrame:
    """Add `previous_rank` and `rank_gain` relative to the same career's row at exactly `period_column` - 1."""
    window = career_window(period_column)
    previous_rank = F.when(
        F.lag(period_column).over(window) == F.col(period_column) - 1,
        F.lag("player_rank").over(window),
    )
    return df.withColumn("previous_rank", previous_rank).withColumn(
        "rank_gain", F.expr("previous_rank - player_rank")
    )


def weekly_rank_movers(rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest rank gains and drops in each ranking list relative to the previous list."""
    ranked = with_list_numbers(
        rankings.filter("player_id IS NOT NULL AND player_rank IS NOT NULL"), rankings
    )
    gain = F.col("rank_gain")
    rank_changes = (
        _with_rank_gain(
            repartition_by_row_count(ranked, rankings.count(), *CAREER_KEY), "list_no"
        )
        .filter(gain != 0)
        .withColumn("direction", F.when(gain > 0, "up").otherwise("down"))
    )
    order_by = [F.abs(gain).desc(), "player_rank", "player_id"]
    top_n = top_per_group(
        rank_changes, ["ranking_type", "direction", "list_no"], order_by, count
    )
    return top_n.select(
        *LIST_KEY,
        "direction",
        "place",
        "player_id",
        "player_rank",
        "previous_rank",
        gain,
    )


def season_end_standings(rankings: DataFrame) -> DataFrame:
    """Return the final ranking list of each season, with each player's year-over-year rank change."""
    season = season_of("day").alias("season")
    dated_lists = filter_dated_lists(count_rows_per_list(rankings))
    season_end_lists = dated_lists.groupBy("ranking_type", season).agg(
        F.max("week_date").alias("week_date")
    )
    standings = filter_dated_rows(
        filter_to_lists(rankings, season_end_lists), ["player_id"]
    ).select("ranking_type", season, "player_id", "week_date", "player_rank", "points")
    return _with_rank_gain(standings, "season")


def rerank_by_points(rankings: DataFrame) -> DataFrame:
    """Re-rank each list by points, with ties sharing a rank, and compare the result with the published ranks.

    Ranks are derived from a histogram of each list's points to avoid sorting large lists or large groups of ties.
    """
    with_points = rankings.filter("points IS NOT NULL")
    histogram = with_points.groupBy(*LIST_KEY, "points").agg(
        F.count("*").alias("frequency")
    )
    total_count = F.col("total")
    below_count = F.col("below")
    tied_count = F.col("frequency")
    points_rank = total_count - below_count - tied_count + 1
    return lookup(
        with_points,
        add_cumulative_frequencies(histogram, LIST_KEY, "points"),
        [*LIST_KEY, "points"],
    ).select(
        *LIST_KEY,
        "player_id",
        "player_rank",
        "points",
        points_rank.alias("points_rank"),
        tied_count.alias("tied_count"),
        (below_count / total_count).alias("share_below"),
        (F.col("player_rank") - points_rank).alias("rank_gap"),
    )


def country_strength(rankings: DataFrame, players: DataFrame) -> DataFrame:
    """Return player counts, points and the best player per country and list. Unknown countries form one group."""
    ranked = repartition_across_cores(
        rankings.filter("player_id IS NOT NULL AND player_rank IS NOT NULL"),
        "player_id",
    )
    countries, row_count = players.select("player_id", "country"), rankings.count()
    ranked, countries = (
        repartition_by_row_count(df, row_count, "player_id")
        for df in (ranked, countries)
    )
    list_points = F.sum(F.col("total_points").cast("double")).over(
        Window.partitionBy("week_date", "ranking_type")
    )
    return (
        ranked.join(countries, "player_id", "left")
        .groupBy("country", "week_date", "ranking_type")
        .agg(
            F.count("*").alias("player_count"),
            F.count_if(F.col("player_rank") <= 100).alias("top_100_count"),
            F.zeroifnull(F.sum("points")).alias("total_points"),
            F.min(F.struct("player_rank", "player_id")).alias("best"),
        )
        .select(
            *LIST_KEY,
            "country",
            "player_count",
            "top_100_count",
            "total_points",
            F.try_divide("total_points", list_points).alias("points_share"),
            F.col("best.player_rank").alias("best_rank"),
            F.col("best.player_id").alias("best_player_id"),
        )
    )
