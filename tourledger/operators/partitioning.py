"""Helpers for repartitioning DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName
from tourledger.scratch import materialize

# Spark's minimum file split size, and the smallest input that justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_TASK_BYTES = 64 * 1024

# A task can sort this many narrow rows in under 100 MB of memory.
ROWS_PER_TASK = 500_000


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. The key must not be skewed.

    A small, well-compressed table would otherwise run as a single task. Input that is already large
    enough to use every core is returned unchanged, which avoids a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(cores, estimated_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, *key)
        if num_tasks > 1 and estimated_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition up to `row_count` rows by a non-skewed key, with at most about `ROWS_PER_TASK` per task.

    Spark sizes tasks by compressed bytes, so with narrow, repetitive rows each task can have many
    millions to sort. Joins and windows on the same key reuse this shuffle.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(row_count / ROWS_PER_TASK / cores), *key)


def partition_by_range(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows into range partitions of similar size, even if the leading columns have low cardinality.

    Adds `range_no`, and `position`, which increases by one per row within a partition. The result is
    materialized, so both are stable for all downstream reads, even if executors are lost.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = partitioned.withColumns(
        {
            "range_no": F.spark_partition_id(),
            "position": F.monotonically_increasing_id(),
        }
    )
    return materialize(numbered, "ranges")
