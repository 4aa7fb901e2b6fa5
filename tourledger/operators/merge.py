"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.functions.columns import all_of
from tourledger.operators.ordering import top_per_group


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order_by`. Each task shuffles only one row per key."""
    return top_per_group(df, key, order_by, 1).drop("place")


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the last row by `order_by`. Nulls compare lower than any value."""
    return top_per_group(df, key, [F.desc(name) for name in order_by], 1).drop("place")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Upsert `source` into `target` using null-safe key matching.

    For each key, the last source row by `order_by` replaces the entire target row or is inserted.
    The result has the target columns plus `merge_action`: 'inserted', 'updated', 'unchanged', or
    'kept' if no source row matches. Differences in the `ignoring` columns do not count as updates.
    """
    row_struct = F.struct(*target.columns)
    old = F.col("old")
    new = F.col("new")
    latest_source = keep_last(source, key, order_by).select(row_struct.alias("new"))
    join_condition = all_of(old[name].eqNullSafe(new[name]) for name in reversed(key))
    is_same = all_of(
        old[name].eqNullSafe(new[name])
        for name in target.columns
        if name not in ignoring
    )
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(is_same, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(row_struct.alias("old"))
        .join(latest_source, join_condition, "full")
        .select(F.coalesce(new, old).alias("merged"), action.alias("merge_action"))
        .select("merged.*", "merge_action")
    )
