"""Career charts: rank or points by date or age, with titles marked on the following ranking week."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.history import (
    build_career_arrays,
    filter_dated_rows,
    filter_ranking_types,
    with_series_label,
)
from tourledger.analytics.titles import explode_titles
from tourledger.domain import (
    AXES,
    CAREER_KEY,
    DATE_RANGES,
    DEFAULT_DATE_RANGE,
    METRIC_COLUMNS,
    RANKING_TYPES,
    TOURNAMENT_TYPES,
    validate_choices,
)
from tourledger.functions.columns import case_when
from tourledger.functions.dates import age_in_years, birth_date, range_start
from tourledger.functions.labels import series_label, tier_to_type, type_tier
from tourledger.operators.joins import asof_join, broadcast_if_small
from tourledger.scratch import checkpoint_and_count


@dataclass(frozen=True)
class ChartView:
    """Chart options. All players are included if `player_ids` is None; the age axis ignores the date range."""

    ranking_type: str = "singles"
    metric: str = "rank"
    axis: str = "date"
    date_range: str = "All"
    title_types: Sequence[str] = TOURNAMENT_TYPES
    player_ids: Sequence[str] | None = None

    def __post_init__(self):
        validate_choices("ranking type", [self.ranking_type], RANKING_TYPES)
        validate_choices("metric", [self.metric], METRIC_COLUMNS)
        validate_choices("axis", [self.axis], AXES)
        validate_choices("date range", [self.date_range], DATE_RANGES)
        validate_choices("tournament type", self.title_types, TOURNAMENT_TYPES)


def _aggregate_title_markers(points: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate titles per chart point into a count (`wins`), the best `tier` and `title_names`.

    Only dates are propagated along a player's timeline; names are collected per point. The three
    aggregates are separate, so the names are never collected if the caller drops that column.
    """
    title = F.struct(
        "tier", "day", F.coalesce("tournament_name", F.lit("")).alias("name")
    )
    finals = titles.select(
        "player_id",
        "day",
        "tournament_name",
        type_tier("tournament_type").alias("tier"),
    )
    return (
        asof_join(finals, points.select("player_id", "day"), ["player_id"], "day")
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .groupBy("player_id", F.col("after.day").alias("marked_day"))
        .agg(F.count("*"), F.min("tier"), F.sort_array(F.collect_list(title))["name"])
        .toDF("player_id", "day", "wins", "tier", "title_names")
    )


def career_chart(
    rankings: DataFrame,
    players: DataFrame,
    tournaments: DataFrame,
    view: ChartView,
    now: datetime,
) -> DataFrame:
    """Return one row per chart point for each known player, with the player's age and title markers.

    A title is marked on the first plotted week on or after its final, provided the series had started
    by the final. `title_names` and `primary_type` put the most prestigious first. The age axis drops
    players without a valid birthdate, and points dated before birth.
    """
    player_filter = (
        F.lit(True)
        if view.player_ids is None
        else F.col("player_id").isin(list(view.player_ids))
    )
    since = range_start("All" if view.axis == "age" else view.date_range, now)
    selected_rankings = filter_ranking_types(rankings, [view.ranking_type]).filter(
        player_filter
    )
    points = filter_dated_rows(
        selected_rankings, ["player_id", METRIC_COLUMNS[view.metric]], since
    )
    selected_tournaments = tournaments.filter(
        F.col("tournament_type").isin(list(view.title_types))
    )
    titles = explode_titles(selected_tournaments, [view.ranking_type]).filter(
        player_filter & (F.col("day") >= since)
    )
    selected_players = players.filter(player_filter).select(
        "player_id",
        series_label().alias("series_label"),
        birth_date("birthdate").alias("born_on"),
    )
    if view.axis == "age":
        selected_players = selected_players.filter("born_on IS NOT NULL")
    titles, title_count = checkpoint_and_count(
        titles.join(selected_players, "player_id", "left_semi")
    )
    champions = broadcast_if_small(titles.select("player_id"), title_count)
    chart = (
        points.join(selected_players, "player_id")
        .join(
            _aggregate_title_markers(
                points.join(champions, "player_id", "left_semi"), titles
            ),
            ["player_id", "day"],
            "left",
        )
        .select(
            "player_id",
            "week_date",
            "series_label",
            age_in_years("born_on", "day").alias("age_years"),
            "player_rank",
            "points",
            F.zeroifnull("wins").alias("title_count"),
            F.coalesce("title_names", F.array()).alias("title_names"),
            tier_to_type("tier").alias("primary_type"),
        )
    )
    return chart.filter("age_years IS NOT NULL") if view.axis == "age" else chart


def career_series(
    rankings: DataFrame, players: DataFrame, date_range: str, now: datetime
) -> DataFrame:
    """Collect each career's ranked weeks within a date range into a sorted array for plotting."""
    validate_choices("date range", [date_range], DATE_RANGES)
    points = filter_dated_rows(
        rankings, ["player_id", "player_rank"], range_start(date_range, now)
    )
    series = build_career_arrays(points, "week_date", "player_rank", "points")
    return with_series_label(series, players).select(
        *CAREER_KEY,
        "series_label",
        F.size("weeks").cast("bigint").alias("point_count"),
        F.col("weeks").alias("series_points"),
    )


def resolve_date_range(points_by_range: Column, date_range: Column) -> Column:
    """Return `date_range` if it has points, else the first non-empty range, given a map of range to point count."""
    candidates = [date_range, *map(F.lit, DATE_RANGES)]
    return case_when(
        (points_by_range[name] > 0, name) for name in candidates
    ).otherwise(DATE_RANGES[-1])


def points_per_range(
    players: DataFrame, rankings: DataFrame, now: datetime
) -> DataFrame:
    """Count chart points per date range and resolve the initial range for each player, ranking type and metric."""
    range_conditions = [F.col("day") >= range_start(name, now) for name in DATE_RANGES]

    def count_by_range(metric: Column) -> Column:
        counts = (F.count(F.when(in_range, metric)) for in_range in range_conditions)
        return F.map_from_arrays(F.lit(list(DATE_RANGES)), F.array(*counts))

    careers = (
        filter_dated_rows(rankings, ["player_id"])
        .groupBy(*CAREER_KEY)
        .agg(
            *(
                count_by_range(F.col(column)).alias(metric)
                for metric, column in METRIC_COLUMNS.items()
            )
        )
    )
    counts_by_metric = F.map_from_arrays(
        F.lit(list(METRIC_COLUMNS)), F.array(*METRIC_COLUMNS)
    )
    counts_by_range = F.col("by_range")
    return (
        players.select(
            "player_id", F.explode(F.lit(list(RANKING_TYPES))).alias("ranking_type")
        )
        .join(careers, ["player_id", "ranking_type"], "left")
        .select(
            "player_id",
            "ranking_type",
            F.explode(counts_by_metric).alias("metric", "by_range"),
        )
        .withColumns(
            {
                f"count_{name.lower()}": F.zeroifnull(counts_by_range[name])
                for name in DATE_RANGES
            }
        )
        .withColumn(
            "range_used", resolve_date_range(counts_by_range, F.lit(DEFAULT_DATE_RANGE))
        )
        .drop("by_range")
    )
