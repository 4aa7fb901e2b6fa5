"""Approximate aggregates using mergeable sketches, which take one pass and shuffle only the sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    TRAILING_DAYS,
    filter_dated_lists,
    filter_dated_rows,
)
from tourledger.functions.dates import season_of

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# This many counters keep the frequency error below 0.03% of the total.
_MAX_TRACKED_PLAYERS = 10_000

_POINTS_QUANTILES = {"points_p50": 0.5, "points_p90": 0.9, "points_p99": 0.99}


def approx_distinct_players(rankings: DataFrame) -> DataFrame:
    """Estimate the trailing 52-week and cumulative distinct player counts as of each ranking list."""
    # Ids are hashed first because the sketch would skip an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("player_id"), _DISTINCT_PRECISION)
    lists = (
        rankings.filter("player_id IS NOT NULL")
        .groupBy("week_date", "ranking_type")
        .agg(sketch.alias("sketch"))
    )
    window = Window.partitionBy("ranking_type").orderBy("day_no")

    def estimate_players_since(start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                window.rangeBetween(start, Window.currentRow)
            )
        )

    dated_lists = filter_dated_lists(lists).withColumn("day_no", F.unix_date("day"))
    return dated_lists.select(
        "ranking_type",
        "week_date",
        estimate_players_since(-TRAILING_DAYS).alias("players_52w"),
        estimate_players_since(Window.unboundedPreceding).alias("players_ever"),
    )


def approx_points_quantiles(rankings: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of points per ranking type and season."""
    quantiles = F.percentile_approx(
        "points", list(_POINTS_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_dated_rows(rankings, ["points"])
        .groupBy("ranking_type", season_of("day").alias("season"))
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_POINTS_QUANTILES)),
        )
    )


def approx_popular_players(mentions: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the players whose estimated share of all chart mentions is at least `min_share`."""
    if not 1 / _MAX_TRACKED_PLAYERS <= min_share <= 1:
        raise ValueError(f"the share must be between {1 / _MAX_TRACKED_PLAYERS} and 1")
    k = min(2 * round(1 / min_share), _MAX_TRACKED_PLAYERS)
    top_k = F.call_function(
        "approx_top_k", F.col("player_id"), F.lit(k), F.lit(_MAX_TRACKED_PLAYERS)
    )
    return (
        mentions.agg(top_k.alias("top"), F.count("*").alias("total_mentions"))
        .select(
            F.inline("top").alias("player_id", "estimated_mentions"), "total_mentions"
        )
        .filter(F.col("estimated_mentions") >= min_share * F.col("total_mentions"))
    )
