"""Transformations of the stored tables shared by the analytics modules.

A player has at most one row per ranking list, so career size is bounded by the number of weeks. Per-career
windows and arrays are therefore safe at any scale; a list is unbounded and is never sent to a single task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tourledger.domain import LIST_KEY, RANKING_TYPES, validate_choices
from tourledger.functions.columns import ColumnOrName, all_of
from tourledger.functions.dates import birth_date, is_valid_date
from tourledger.functions.keys import collect_distinct_keys, build_key_filter
from tourledger.functions.labels import series_label
from tourledger.operators.joins import broadcast_if_small
from tourledger.scratch import checkpoint

# A trailing year is 52 weekly lists: the current one and those up to this many days before it.
TRAILING_DAYS = 363


def career_window(*order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by career. `player_id` comes first to speed up the sort."""
    return Window.partitionBy("player_id", "ranking_type").orderBy(*order_by)


def list_window() -> WindowSpec:
    """Return a window partitioned by ranking type and ordered by date, for DataFrames with one row per list."""
    return Window.partitionBy("ranking_type").orderBy("week_date")


def filter_ranking_types(
    df: DataFrame, ranking_types: Sequence[str] | None
) -> DataFrame:
    """Filter to the given ranking types, or keep all rows if None. Raise ValueError for an unknown type."""
    if ranking_types is None:
        return df
    validate_choices("ranking type", ranking_types, RANKING_TYPES)
    return df.filter(F.col("ranking_type").isin(list(ranking_types)))


def filter_dated_rows(
    rankings: DataFrame, required: Sequence[str] = (), since: date | None = None
) -> DataFrame:
    """Keep rows with a valid date and non-null `required` columns, adding the parsed date as `day`.

    Valid date strings sort chronologically, so `since` is applied to the string to allow predicate pushdown.
    """
    if since:
        rankings = rankings.filter(F.col("week_date") >= since.isoformat())
    valid_rankings = rankings.filter(
        all_of([*map(F.isnotnull, required), is_valid_date("week_date")])
    )
    return valid_rankings.withColumn("day", F.col("week_date").try_cast("date"))


def count_rows_per_list(rankings: DataFrame) -> DataFrame:
    """Return one row per ranking list with its `row_count`."""
    return rankings.groupBy(*LIST_KEY).agg(F.count("*").alias("row_count"))


def filter_dated_lists(list_aggregates: DataFrame) -> DataFrame:
    """Apply `filter_dated_rows` to per-list aggregates. The checkpoint blocks filter pushdown to every source row."""
    return filter_dated_rows(checkpoint(list_aggregates))


def number_lists(lists: DataFrame) -> DataFrame:
    """Return a lookup table of lists with `list_no` (1-based per ranking type) and `is_last_list`."""
    numbered = lists.select(
        *LIST_KEY,
        F.row_number().over(list_window()).alias("list_no"),
        F.lead("week_date").over(list_window()).isNull().alias("is_last_list"),
    )
    return broadcast_if_small(numbered)


def with_list_numbers(df: DataFrame, rankings: DataFrame) -> DataFrame:
    """Keep rows from lists with a valid date, adding the columns from `number_lists`."""
    return df.join(
        number_lists(filter_dated_lists(count_rows_per_list(rankings))), list(LIST_KEY)
    )


def filter_to_lists(rankings: DataFrame, lists: DataFrame) -> DataFrame:
    """Filter rankings to the given lists, collecting their keys into a predicate that is pushed down to the scan."""
    return rankings.filter(
        build_key_filter(LIST_KEY, collect_distinct_keys(lists, LIST_KEY))
    )


def build_career_arrays(df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per career with `weeks`, an ascending array holding one struct of `fields` per input row."""
    # Partial aggregation doesn't reduce collect_list data, so repartition first to avoid sorting on both shuffle sides.
    weeks = F.sort_array(F.collect_list(F.struct(*fields)))
    return (
        df.repartition("player_id")
        .groupBy("player_id", "ranking_type")
        .agg(weeks.alias("weeks"))
    )


def select_birthdates(players: DataFrame) -> DataFrame:
    """Select `player_id` and `born_on`, which is null if the birthdate is missing or invalid."""
    return players.select("player_id", birth_date("birthdate").alias("born_on"))


def with_series_label(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add `series_label`, the chart label for each row's player."""
    with_name = df.join(players.select("player_id", "player_name"), "player_id", "left")
    return with_name.select(*df.columns, series_label().alias("series_label"))
