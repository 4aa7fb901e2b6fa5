"""Column expressions and DataFrame helpers shared by the operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a 16-byte hash key that distinguishes documents with null or duplicate ids and is stable on retries."""
    hash_input = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
    )
    return F.coalesce(F.unhex(F.md5(hash_input)), F.lit(b""))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = unused_column_name(df)
    temp_df = df.withColumn(name, struct_col)
    return temp_df.withColumns(
        {field: F.col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` on `row_key` and add the fields of `build_struct(result_row)`. Result keys must be unique."""
    name = unused_column_name(docs)
    packed = results.select(F.struct("*").alias(name))
    joined = docs.join(packed, row_key() == F.col(name)["row_key"], "left")
    return with_struct_fields(joined, build_struct(F.col(name))).drop(name)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a condition on an operator's output, preserving the input schema."""
    return (
        operator(docs.select("doc_id", "text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows of a narrow DataFrame by taking the smallest row hashes.

    A limit alone would collect `max_rows` rows from every task, so prefilter to about twice that many in total.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
