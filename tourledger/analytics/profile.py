"""Data profiling for the stored tables: row counts, completeness, freshness, distributions and leaderboards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.domain import BIO_FIELDS, RANKING_TYPES
from tourledger.functions.bios import has_bio
from tourledger.functions.columns import case_when
from tourledger.functions.dates import valid_date
from tourledger.functions.numbers import rounded_percent
from tourledger.functions.text import blank_to_null
from tourledger.operators.joins import union_with_label, union_all
from tourledger.operators.ordering import (
    add_cumulative_frequencies,
    exact_quantile,
    top_per_group,
    top_rows,
)
from tourledger.scratch import checkpoint

# Freshness thresholds: rankings are flagged 'danger' or 'warn' when the latest week is older than this many days.
STALE_DANGER_DAYS = 14
STALE_WARNING_DAYS = 7

_OPTIONAL_COLUMNS = {
    "rankings": ("points_move", "tournaments_played", "dropping", "next_best"),
    "players": BIO_FIELDS,
    "tournaments": (
        "start_date",
        "end_date",
        "singles_winner_id",
        "doubles_winner_ids",
    ),
}
_NUMERIC_COLUMNS = {
    "rankings": ("player_rank", "points"),
    "players": ("height_cm", "weight_kg"),
    "tournaments": ("season",),
}

# Ranking facets required by the summary and by the full profile, respectively.
SUMMARY_FACETS = ("player_id", "week_date")
ALL_FACETS = (*SUMMARY_FACETS, *_NUMERIC_COLUMNS["rankings"])


def ranking_facets(rankings: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Aggregate rankings for profiling in a single pass, with one row per ranking type, `facet` column and value.

    Each row has a row count (`size`), max points (`peak`) and a non-null count for each optional column.
    Null facet values form their own group.
    """
    facet = case_when((F.grouping(name) == 0, name) for name in facets).alias("facet")
    non_null_counts = (
        F.count(name).alias(name) for name in _OPTIONAL_COLUMNS["rankings"]
    )
    return (
        rankings.withColumn("peak", F.col("points"))
        .groupingSets(
            [["ranking_type", name] for name in facets], "ranking_type", *facets
        )
        .agg(
            facet,
            F.count("*").alias("size"),
            F.max("peak").alias("peak"),
            *non_null_counts
        )
    )


def _assign_datasets(facets: DataFrame, facet_names: Sequence[str]) -> DataFrame:
    """Filter to the given facets and add `dataset`. Zero-size placeholder rows keep empty datasets in the output."""
    ranking_types = facets.sparkSession.tvf.explode(F.lit(list(RANKING_TYPES))).toDF(
        "ranking_type"
    )
    placeholders = ranking_types.select(
        "*", F.explode(F.lit(list(facet_names))).alias("facet"), F.lit(0).alias("size")
    )
    selected_facets = facets.filter(
        F.col("ranking_type").isin(*RANKING_TYPES) & F.col("facet").isin(*facet_names)
    )
    return union_all([selected_facets, placeholders]).withColumn(
        "dataset", F.concat(F.lit("rankings_"), "ranking_type")
    )


def _summarize_rankings(facets: DataFrame, today: date) -> DataFrame:
    is_week_facet = F.col("facet") == "week_date"
    latest_date = F.max("week_date")
    size = F.col("size")
    stale_days = F.datediff(
        F.lit(today), valid_date(F.substring(latest_date, 1, 10))
    ).cast("bigint")
    stale_class = F.when(stale_days > STALE_DANGER_DAYS, "danger").when(
        stale_days > STALE_WARNING_DAYS, "warn"
    )
    by_dataset = _assign_datasets(facets, SUMMARY_FACETS).groupBy("dataset")
    return by_dataset.agg(
        F.sum(F.when(is_week_facet, size)).alias("row_count"),
        F.count_if(~is_week_facet & (size > 0)).alias("unique_players"),
        F.count_if(is_week_facet & (size > 0)).alias("unique_weeks"),
        F.concat(F.min("week_date"), F.lit(" to "), latest_date).alias("date_range"),
        latest_date.alias("latest_date"),
        stale_days.alias("stale_days"),
        stale_class.alias("stale_class"),
    )


def _summarize_players(players: DataFrame) -> DataFrame:
    player_count = F.count("*")
    bio_count = F.count_if(has_bio())
    birthdate_count = F.count("birthdate")
    return players.agg(
        player_count.alias("row_count"),
        bio_count.alias("with_bio"),
        rounded_percent(bio_count, player_count).alias("bio_pct"),
        birthdate_count.alias("with_birthdate"),
        rounded_percent(birthdate_count, player_count).alias("birthdate_pct"),
        F.count_distinct("country").alias("countries"),
    )


def _summarize_tournaments(tournaments: DataFrame) -> DataFrame:
    type_stats = tournaments.groupBy("tournament_type").agg(
        F.count("*").alias("size"),
        F.count("singles_winner_name").alias("winners"),
        F.min("season").alias("first"),
        F.max("season").alias("last"),
    )
    type_entry = F.struct(
        "tournament_type", F.concat_ws(":", "tournament_type", "size").alias("text")
    )
    event_count = F.zeroifnull(F.sum("size"))
    winner_count = F.zeroifnull(F.sum("winners"))
    return type_stats.agg(
        event_count.alias("row_count"),
        F.concat(F.min("first"), F.lit("-"), F.max("last")).alias("year_range"),
        blank_to_null(
            F.array_join(F.sort_array(F.collect_list(type_entry))["text"], ",")
        ).alias("type_counts"),
        winner_count.alias("with_winners"),
        rounded_percent(winner_count, event_count).alias("winner_pct"),
    )


def data_summary(
    facets: DataFrame, players: DataFrame, tournaments: DataFrame, today: date
) -> DataFrame:
    """Return one row per dataset with its row count, coverage and freshness. Metrics that don't apply are null."""
    summaries = {
        "players": _summarize_players(players),
        "tournaments": _summarize_tournaments(tournaments),
    }
    return union_all(
        [_summarize_rankings(facets, today), union_with_label("dataset", summaries)]
    )


def column_completeness(
    facets: DataFrame, players: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Count non-null values in each optional column. Counts for rankings come from the `week_date` facet."""
    non_null_totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in _OPTIONAL_COLUMNS["rankings"]
    )
    by_dataset = _assign_datasets(facets, ["week_date"]).groupBy("dataset")
    counts = {
        "rankings": by_dataset.agg(F.sum("size").alias("row_count"), *non_null_totals)
    }
    for name, df in {"players": players, "tournaments": tournaments}.items():
        non_null_counts = (
            F.count(column).alias(column) for column in _OPTIONAL_COLUMNS[name]
        )
        counts[name] = df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            *non_null_counts
        )
    unpivoted = union_all(
        df.unpivot(
            ["dataset", "row_count"],
            list(_OPTIONAL_COLUMNS[name]),
            "column_name",
            "filled_count",
        )
        for name, df in counts.items()
    )
    filled_pct = F.zeroifnull(F.try_divide(100.0 * F.col("filled_count"), "row_count"))
    return unpivoted.select(
        "dataset",
        "column_name",
        "row_count",
        "filled_count",
        filled_pct.alias("filled_pct"),
    )


def _unpivot_numeric_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Unpivot numeric columns to rows of `size` 1. Zero-size placeholder rows keep empty datasets in the output."""
    columns = list(_NUMERIC_COLUMNS[dataset])
    unpivoted = df.unpivot([], columns, "column_name", "value").withColumn(
        "size", F.lit(1)
    )
    placeholders = (
        df.sparkSession.tvf.explode(F.lit(columns))
        .toDF("column_name")
        .withColumn("size", F.lit(0))
    )
    return union_with_label("dataset", {dataset: union_all([unpivoted, placeholders])})


def numeric_profile(
    facets: DataFrame, players: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Compute the count, min, max, mean and exact median of each numeric column from a single histogram."""
    group_key = ["dataset", "column_name"]
    size = F.col("size")
    metrics = _NUMERIC_COLUMNS["rankings"]
    ranking_values = _assign_datasets(facets, metrics).select(
        "dataset",
        F.col("facet").alias("column_name"),
        F.coalesce(*metrics).alias("value"),
        size,
    )
    histogram = (
        union_all(
            [
                ranking_values,
                _unpivot_numeric_columns(players, "players"),
                _unpivot_numeric_columns(tournaments, "tournaments"),
            ]
        )
        .groupBy(*group_key, "value")
        .agg(
            F.sum(size).alias("rows"),
            F.sum(F.nvl2("value", size, F.lit(0))).alias("frequency"),
        )
    )
    exact_sum = F.sum(F.col("value").cast("decimal(19, 0)") * F.col("frequency"))
    return (
        add_cumulative_frequencies(checkpoint(histogram), group_key, "value")
        .groupBy(*group_key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("frequency").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.try_divide(exact_sum.cast("double"), F.sum("frequency")).alias(
                "mean_value"
            ),
            exact_quantile("value", 0.5).alias("median_value"),
        )
    )


def _value_counts(df: DataFrame, column: str, output_column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .count()
        .toDF(output_column, "row_count")
    )


def category_counts(
    players: DataFrame, tournaments: DataFrame, recent_seasons: int = 5
) -> DataFrame:
    """Count players by handedness and by backhand, and tournaments by type and by recent season."""
    season_counts = (
        _value_counts(tournaments, "season", "category")
        .orderBy(F.desc("category"))
        .limit(recent_seasons)
    )
    breakdowns = {
        "handedness": _value_counts(players, "handedness", "category"),
        "backhand": _value_counts(players, "backhand", "category"),
        "tournament_type": _value_counts(tournaments, "tournament_type", "category"),
        "recent_season": season_counts.withColumn(
            "category", F.col("category").cast("string")
        ),
    }
    return union_with_label("breakdown", breakdowns)


def top_players_by_points(rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top players by career-high points for each ranking type."""
    max_points = (
        rankings.filter("player_id IS NOT NULL AND points IS NOT NULL")
        .groupBy("ranking_type", "player_id")
        .agg(F.max("points").alias("max_points"))
    )
    top_n = top_per_group(
        max_points, ["ranking_type"], [F.desc("max_points"), "player_id"], count
    )
    return top_n.select("ranking_type", "place", "player_id", "max_points")


def top_countries(
    players: DataFrame, tournaments: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top countries by number of players and by number of tournaments hosted."""
    counts = {
        "players": _value_counts(players, "country", "country"),
        "tournaments": _value_counts(tournaments, "country_code", "country"),
    }
    top_n = top_per_group(
        union_with_label("dataset", counts),
        ["dataset"],
        [F.desc("row_count"), "country"],
        count,
    )
    return top_n.select("dataset", "place", "country", "row_count")


def top_title_winners(tournaments: DataFrame, count: int = 10) -> DataFrame:
    """Return the players with the most singles titles. An ID that appears under two names counts as two players."""
    title_counts = (
        tournaments.filter("singles_winner_id IS NOT NULL")
        .groupBy("singles_winner_id", "singles_winner_name")
        .count()
        .toDF("player_id", "name", "title_count")
    )
    display_name = F.coalesce(
        blank_to_null("name"), F.concat(F.lit("ID: "), "player_id")
    )
    top_n = top_rows(title_counts, [F.desc("title_count"), "player_id", "name"], count)
    return top_n.select(
        "place", "player_id", display_name.alias("display_name"), "title_count"
    )
