"""Helpers for skewed, null-safe and as-of joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.functions.columns import all_of
from tourledger.scratch import checkpoint_and_count

# Broadcast threshold for tables with a few narrow columns. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` is within the threshold used by `broadcast_if_small`."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough, counting it unless `row_count` is given.

    The planner estimates an aggregate's size from its input, so without the hint it would shuffle
    the other side of the join before discovering that the aggregate is small.
    """
    if row_count is None:
        rows, row_count = checkpoint_and_count(rows)
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def shuffled(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast, regardless of estimated size.

    The planner estimates size from the compressed source files and counts an exploded array as one
    element. The data collected on the driver for a broadcast can be a hundred times the estimate.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table on a potentially skewed key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A table just grouped by the join key would skip that shuffle and leave a hot key in one task. The
    null-safe condition hashes differently, so the table is always shuffled and the key can be split.
    """
    key_aliases = {name: f"_{name}" for name in key}
    join_condition = all_of(
        F.equal_null(name, alias) for name, alias in reversed(key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _find_asof_neighbours(
    probes: DataFrame, series: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Find the series rows before and after each distinct probe by sorting both into one timeline per `by` key."""
    payload = F.struct(*(name for name in series.columns if name not in by))
    timeline = union_all([probes, series.select(*by, on, payload.alias("series_row"))])
    is_probe = F.isnull("series_row")
    window = Window.partitionBy(*reversed(by)).orderBy(on, is_probe)
    neighbours = {
        "before": F.expr("lag(series_row) IGNORE NULLS").over(window),
        "next": F.expr("lead(series_row) IGNORE NULLS").over(window),
    }
    before, probe_time = F.col("before"), F.col(on)
    after = F.when(before[on] == probe_time, before).when(
        probe_time.isNotNull(), F.col("next")
    )
    return (
        timeline.withColumns(neighbours)
        .filter(is_probe)
        .select(*probes.columns, before, after.alias("after"))
    )


def asof_join(
    rows: DataFrame, series: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Join each row to its nearest series rows, as structs `before` (at or before) and `after` (at or after).

    `series` must have at most one row per (by, on). Only the distinct (by, on) values of `rows` are added
    to the timeline, so each window partition is bounded by the number of dates, regardless of key skew.
    """
    key = [on, *by]
    return lookup(
        rows, _find_asof_neighbours(rows.select(*key).distinct(), series, by, on), key
    )
