"""Row numbers, ranks, quantiles and runs within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName
from tourledger.operators.joins import broadcast_if_small, lookup
from tourledger.operators.partitioning import partition_by_range

# Each histogram band spans 2 ** 16 consecutive integers.
_BAND_BITS = 16


def row_number_in(window: WindowSpec) -> Column:
    """Return the 1-based row number over a window, aliased as `place`."""
    return F.row_number().over(window).cast("bigint").alias("place")


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Return the running sum excluding the current row. The window's ordering must have no ties."""
    return F.sum(value_col).over(window) - F.col(value_col)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in `place`.

    Spark applies the limit in every task before the shuffle, so group size doesn't matter.
    """
    # Keys are listed coarse to fine; reverse them, as sorting is fastest with a high-cardinality first column.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(group_cols)).orderBy(*order_by)
    )
    place = F.col("place")
    return (
        df.withColumn("place", row_number)
        .filter(place <= limit)
        .withColumn("place", place.cast("bigint"))
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows overall, numbered in `place`. Only those rows move to a single partition."""
    limited = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return limited.withColumn("place", F.monotonically_increasing_id() + 1)


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within a few very large groups, without shuffling a group to one task.

    The rows are range-partitioned, and each partition's offset within its group is computed by a
    window over one row per partition.
    """
    partitioned = partition_by_range(df, [*group_cols, *order_by])
    rows_before = sum_before(
        "size", Window.partitionBy(*group_cols).orderBy("range_no")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "range_no")
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(
            *group_cols, "range_no", (rows_before + 1 - F.col("first")).alias("shift")
        )
    )
    with_offsets = lookup(
        partitioned, broadcast_if_small(offsets), [*group_cols, "range_no"]
    )
    return with_offsets.select(
        *df.columns, (F.col("position") + F.col("shift")).alias(output_col)
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the global sum of `value_col` over all preceding rows, using range partitions as in `add_row_numbers`."""
    partitioned = partition_by_range(df, order_by)
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(value_col).alias("subtotal"))
        .select(
            "range_no",
            sum_before("subtotal", Window.orderBy("range_no")).alias("carried"),
        )
    )
    local_sums = partitioned.withColumn(
        "in_range",
        sum_before(value_col, Window.partitionBy("range_no").orderBy("position")),
    )
    return local_sums.join(offsets, "range_no").select(
        *df.columns, (F.col("carried") + F.col("in_range")).alias(output_col)
    )


def add_cumulative_frequencies(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `below` (the frequency of smaller values) and `total` to rows of (group, integer value, `frequency`).

    Sums are computed within bands of adjacent values and then across the bands, so a group may have
    any number of distinct values.
    """
    banded = histogram.withColumn("band", F.shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum("frequency").alias("size"))
        .select(
            *group_cols,
            "band",
            sum_before("size", group_window.orderBy("band")).alias("below_band"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    local_sums = banded.withColumn(
        "in_band",
        sum_before(
            "frequency", Window.partitionBy(*group_cols, "band").orderBy(value_col)
        ),
    )
    return lookup(local_sums, band_offsets, [*group_cols, "band"]).select(
        *histogram.columns,
        (F.col("below_band") + F.col("in_band")).alias("below"),
        "total",
    )


def exact_quantile(value_col: str, probability: float) -> Column:
    """Aggregate the output of `add_cumulative_frequencies` to an exact, linearly interpolated quantile."""
    position = (F.col("total") - 1) * float(probability)

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value_col))).cast("double")

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def collapse_value_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's rows, ordered by (`time_col`, `tiebreak_col`), into maximal runs of equal values.

    Returns the key, a 1-based `run_no`, the values, `valid_from`, `valid_to` (the start of the next run)
    and `row_count`. Runs are found within range partitions and then merged across their boundaries,
    so the only window over an entire key processes one row per partition.
    """
    order_by = [key_col, time_col, tiebreak_col]
    range_window = Window.partitionBy(key_col, "range_no").orderBy("position")
    partial_runs = (
        partition_by_range(
            df.select(*order_by, F.struct(*value_cols).alias("value")), order_by
        )
        .withColumn(
            "changed", ~F.equal_null("value", F.lag("value").over(range_window))
        )
        .withColumn("piece_no", F.count_if("changed").over(range_window))
        .groupBy(key_col, "range_no", "piece_no", "value")
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("row_count"))
    )
    key_window = Window.partitionBy(key_col).orderBy("range_no")
    cumulative_runs = F.sum(F.col("pieces") - F.col("continued")).over(key_window)
    offsets = (
        partial_runs.groupBy(key_col, "range_no")
        .agg(
            F.count("*").alias("pieces"),
            F.min_by("value", "piece_no").alias("first"),
            F.max_by("value", "piece_no").alias("last"),
        )
        .withColumn(
            "continued",
            F.equal_null("first", F.lag("last").over(key_window)).cast("int"),
        )
        .select(key_col, "range_no", (cumulative_runs - F.col("pieces")).alias("shift"))
    )
    # Emit each partial run twice: once for its own run, and once to set the previous run's `valid_to`.
    is_own_run = F.col("own")
    valid_from = F.col("valid_from")
    return (
        partial_runs.join(offsets, [key_col, "range_no"])
        .withColumn("own", F.explode(F.lit([True, False])))
        .withColumn(
            "run_no", F.col("piece_no") + F.col("shift") - (~is_own_run).cast("int")
        )
        .filter("run_no > 0")
        .groupBy(key_col, "run_no")
        .agg(
            F.max_by("value", is_own_run).alias("value"),
            F.min(F.when(is_own_run, valid_from)).alias("valid_from"),
            F.min(F.when(~is_own_run, valid_from)).alias("valid_to"),
            F.sum(F.when(is_own_run, F.col("row_count"))).alias("row_count"),
        )
        .select(key_col, "run_no", "value.*", "valid_from", "valid_to", "row_count")
    )
