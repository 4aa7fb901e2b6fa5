"""Resolve logged chart links to the charts they display.

Joining each link to its players' histories would duplicate a popular career once per link. Instead, links
join to series pre-aggregated into a few categories of points that every chart treats identically.
Sets of tournament types are encoded as bitmasks, with one bit per type.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.charts import resolve_date_range
from tourledger.analytics.history import (
    select_birthdates,
    career_window,
    filter_dated_rows,
)
from tourledger.analytics.titles import explode_titles
from tourledger.domain import CAREER_KEY, DATE_RANGES, METRIC_COLUMNS, TOURNAMENT_TYPES
from tourledger.functions.columns import all_of, case_when, sum_of, map_value
from tourledger.functions.dates import range_start
from tourledger.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    union_all,
)
from tourledger.scratch import checkpoint, checkpoint_and_count

_LINK_COLUMNS = ("request_id", "axis", "date_range", "range_pinned")
_LINE_KEY = ("metric", *CAREER_KEY)
# Matches the partition key order of `career_window`, so joins by career reuse its shuffle and sort.
_CAREER_COLUMNS = list(reversed(CAREER_KEY))
_TYPE_BITS = {name: 1 << tier for tier, name in enumerate(TOURNAMENT_TYPES)}


def _has_any_type(column: str, type_mask: Column | int) -> Column:
    return F.col(column).bitwiseAND(type_mask) != 0


def _metric_column(prefix: str) -> Column:
    """Select the `<prefix>_<metric>` column matching each row's `metric`, such as `has_rank` or `has_points`."""
    return case_when(
        (F.col("metric") == metric, F.col(f"{prefix}_{metric}"))
        for metric in METRIC_COLUMNS
    )


def _get_requested_lines(mentions: DataFrame, players: DataFrame) -> DataFrame:
    """Return the distinct requested series with `born_on`, one row per matching record in `players`.

    `entries` counts the player's records, and `birthdates` counts those with a valid birthdate.
    """
    player_window = Window.partitionBy("player_id")
    counts = {
        "entries": F.count("*").over(player_window),
        "birthdates": F.count("born_on").over(player_window),
    }
    return (
        mentions.select(*_LINE_KEY)
        .distinct()
        .join(select_birthdates(players).withColumns(counts), "player_id")
    )


def _filter_and_partition_by_career(
    df: DataFrame, series: DataFrame, mention_count: int
) -> DataFrame:
    """Filter to the requested careers and partition by career, shuffling `df` once with or without a broadcast."""
    careers = broadcast_if_small(
        series.select(*_CAREER_COLUMNS).distinct(), mention_count
    )
    # These rows compress so well that coalescing partitions by size would give each task far more rows to sort.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(mention_count):
        return df.join(careers, _CAREER_COLUMNS).repartition(
            num_partitions, *_CAREER_COLUMNS
        )
    return df.repartition(num_partitions, *_CAREER_COLUMNS).join(
        careers, _CAREER_COLUMNS
    )


def _build_timelines(
    rankings: DataFrame,
    tournaments: DataFrame,
    series: DataFrame,
    mention_count: int,
    now: datetime,
) -> DataFrame:
    """Annotate each charted week with the latest title date per type as of that week and each metric's prior date."""
    day = F.col("day")
    finals = (
        explode_titles(tournaments)
        .groupBy(*CAREER_KEY, day)
        .agg(F.bit_or(map_value("tournament_type", _TYPE_BITS)).alias("types"))
    )
    metric_flags = (
        F.isnotnull(column).alias(f"has_{metric}")
        for metric, column in METRIC_COLUMNS.items()
    )
    weeks = filter_dated_rows(rankings, ["player_id"], range_start("All", now)).select(
        *CAREER_KEY, day, *metric_flags
    )
    preceding_window = career_window(day, F.isnull("types")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    conditions = {
        **{
            f"last_{name}": _has_any_type("types", bit)
            for name, bit in _TYPE_BITS.items()
        },
        **{f"previous_{metric}": F.col(f"has_{metric}") for metric in METRIC_COLUMNS},
    }
    return _filter_and_partition_by_career(
        union_all([weeks, finals]), series, mention_count
    ).withColumns(
        {
            name: F.max(F.when(condition, day)).over(preceding_window)
            for name, condition in conditions.items()
        }
    )


def _count_points_by_category(
    timelines: DataFrame, series: DataFrame, now: datetime
) -> DataFrame:
    """Return each series with its point categories (`kinds`) and the number of `weeks` in each.

    A category combines the narrowest date range containing the point (`range_no`), whether the player was
    `born`, and the tournament types won `on_the_day` and `since_previous` point. The latter are shown only
    if the chart also includes the previous point, i.e. in range `previous_range_no` or wider.
    """
    day = F.col("day")
    previous_day = F.col("previous")

    def get_range_index(date_col: Column) -> Column:
        return case_when(
            (date_col >= range_start(name, now), index)
            for index, name in enumerate(DATE_RANGES)
        )

    def get_types_won_after(cutoff: Column) -> Column:
        return sum_of(
            F.when(F.col(f"last_{name}") > cutoff, bit).otherwise(0)
            for name, bit in _TYPE_BITS.items()
        )

    category_columns = {
        "range_no": get_range_index(day),
        "born": day >= F.col("born_on"),
        "on_the_day": get_types_won_after(F.date_sub(day, 1)),
        "previous_range_no": F.when(
            F.col("since_previous") > 0, get_range_index(previous_day)
        ),
    }
    series_columns = [*reversed(_LINE_KEY), "entries", "birthdates"]
    weeks = timelines.withColumnsRenamed({name: f"_{name}" for name in _CAREER_COLUMNS})
    join_condition = all_of(
        [
            *(F.col(name) == F.col(f"_{name}") for name in _CAREER_COLUMNS),
            _metric_column("has"),
        ]
    )
    return (
        series.join(weeks, join_condition, "left")
        .withColumn("previous", _metric_column("previous"))
        .withColumn("since_previous", get_types_won_after(previous_day))
        .withColumns(category_columns)
        .groupBy(*series_columns, "since_previous", *category_columns)
        .agg((F.count(day) * F.col("entries")).alias("weeks"))
        .groupBy(*series_columns)
        .agg(
            F.collect_list(
                F.struct("since_previous", *category_columns, "weeks")
            ).alias("kinds")
        )
    )


def _build_view_aggregates(type_mask: Column) -> list[Column]:
    """Build aggregates over point categories that count `points` and `markers` per date range and on the 'age' axis."""
    # Map each view to two predicates: whether it includes the point, and whether it includes the previous point.
    views = {
        name: (F.col("range_no") <= i, F.col("previous_range_no") <= i)
        for i, name in enumerate(DATE_RANGES)
    }
    views["age"] = (F.col("born"), F.lit(True))
    won_on_day = _has_any_type("on_the_day", type_mask)
    won_since_previous = _has_any_type("since_previous", type_mask)
    count_conditions = {
        "points": [in_view for in_view, _ in views.values()],
        "markers": [
            in_view & (won_on_day | (previous_in_view & won_since_previous))
            for in_view, previous_in_view in views.values()
        ],
    }
    view_names = F.lit(list(views))
    weeks = F.col("weeks")
    return [
        F.map_from_arrays(
            view_names,
            F.array(*(F.sum(F.when(condition, weeks)) for condition in conditions)),
        ).alias(name)
        for name, conditions in count_conditions.items()
    ]


def resolve_link_charts(
    links: DataFrame,
    rankings: DataFrame,
    players: DataFrame,
    tournaments: DataFrame,
    now: datetime,
) -> DataFrame:
    """Resolve the axis and date range of each parsed chart link, and count its players, points and title markers.

    The age axis falls back to dates if no selected player has a birthdate, and an empty range widens
    unless the link pins it.
    """
    requested_bits = (
        F.when(F.array_contains("title_types", name), bit).otherwise(0)
        for name, bit in _TYPE_BITS.items()
    )
    mentions, mention_count = checkpoint_and_count(
        links.withColumn("wanted", sum_of(requested_bits))
        .withColumn("player_id", F.explode_outer(F.array_distinct("player_ids")))
        .select(*_LINK_COLUMNS, "wanted", *_LINE_KEY)
    )
    series = checkpoint(_get_requested_lines(mentions, players))
    point_counts = _count_points_by_category(
        _build_timelines(rankings, tournaments, series, mention_count, now), series, now
    )
    is_first_player_row = F.zeroifnull("kind_no") == 0
    totals = (
        lookup(mentions, point_counts, _LINE_KEY, "left")
        .select("*", F.posexplode_outer("kinds").alias("kind_no", "kind"))
        .select("*", "kind.*")
        .groupBy(*_LINK_COLUMNS)
        .agg(
            F.zeroifnull(F.sum(F.when(is_first_player_row, F.col("entries")))).alias(
                "selected_count"
            ),
            F.zeroifnull(F.sum(F.when(is_first_player_row, F.col("birthdates")))).alias(
                "with_birthdate"
            ),
            *_build_view_aggregates(F.col("wanted")),
        )
    )
    use_age_axis = F.expr("axis = 'age' AND with_birthdate > 0")
    date_range = F.col("date_range")
    view = F.col("view")
    resolved_view = (
        F.when(use_age_axis, "age")
        .when(F.col("range_pinned"), date_range)
        .otherwise(resolve_date_range(F.col("points"), date_range))
    )
    return totals.withColumn("view", resolved_view).select(
        "request_id",
        "selected_count",
        F.when(use_age_axis, F.col("with_birthdate"))
        .otherwise(F.col("selected_count"))
        .alias("eligible_count"),
        F.when(use_age_axis, "age").otherwise("date").alias("axis_used"),
        F.when(use_age_axis, "All").otherwise(view).alias("range_used"),
        F.zeroifnull(F.col("points")[view]).alias("point_count"),
        F.zeroifnull(F.col("markers")[view]).alias("marker_count"),
    )
