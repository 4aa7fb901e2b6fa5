"""Helpers for reading and writing test tables without Spark, and for comparing rows."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tourledger.sources import tables
from tourledger.sources.tables import Table

ALL_TABLES = [
    table
    for name, table in vars(tables).items()
    if isinstance(table, Table) and not name.startswith("TRACED_")
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    tables.BIO_FEED.columns["bio_items"]: pa.list_(
        pa.struct({"item_label": pa.string(), "item_text": pa.string()})
    ),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-06-01 00:00 UTC."""
    return datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(
        seconds=seconds, **timedelta_kwargs
    )


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def create_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema; columns missing from a row are null."""
    return spark.createDataFrame(to_arrow_table(table, rows))


def create_inferred_df(
    spark: SparkSession, columns: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the space-separated column names, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def write_table(folder: Path, table: Table, rows: list[dict]) -> None:
    pq.write_table(to_arrow_table(table, rows), table.path_in(folder))


def read_table(folder: str, table: Table) -> list[dict]:
    return pq.read_table(table.path_in(folder)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            if Path(table.path_in(folder)).exists():
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM '{table.path_in(folder)}'"
                )
        return connection.sql(sql).to_arrow_table()


def _to_comparable(value):
    match value:
        case dict():
            return tuple(
                (key, _to_comparable(item)) for key, item in sorted(value.items())
            )
        case list() | tuple():
            return tuple(map(_to_comparable, value))
        case datetime():
            return value.astimezone(timezone.utc).isoformat()
    return value


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _mask_floats(value):
    return (
        tuple(map(_mask_floats, value))
        if isinstance(value, tuple)
        else "" if isinstance(value, float) else value
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, including duplicate counts, ignoring order and floating-point rounding."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_comparable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=lambda row: repr(_mask_floats(row)))
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert len(extra) == len(
        missing
    ), f"{len(extra)} unexpected, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as {mismatches[0][0]} from {mismatches[0][1]}"
