"""Outputs for downstream systems: work lists, the week list cache and the history export.

Outputs are versioned. Each version (an edition) is written to a new directory, and the `_current` pointer
identifies the active one, so publishing is atomic and a failed write leaves the current edition intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName, to_one_based
from tourledger.functions.dates import to_utc
from tourledger.sources.files import Folder, AtomicPointer
from tourledger.sources.tables import Table

WEEK_CACHE_TTL_HOURS = 12

_POINTER_DIR = "_current"
_WEEK_CACHE = Table(
    "week_cache",
    {"fetched_at": "decimal(20,6)", "dates": "array<string>", "ranking_type": "string"},
)
_HISTORY_EXPORT = Table("history_export", {"history_json": "string"})


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output path and commit it as the current edition if the block succeeds."""
    folder = Folder(spark, path)
    name = f"edition-{uuid.uuid4().hex}"
    yield f"{folder.uri}/{name}"
    AtomicPointer(folder, _POINTER_DIR).advance(name)


def current_edition(spark: SparkSession, path: str) -> str | None:
    """Return the path of the current edition, or None if there isn't one."""
    folder = Folder(spark, path)
    name = AtomicPointer(folder, _POINTER_DIR).text
    return f"{folder.uri}/{name}" if name and folder.exists(name) else None


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish the DataFrame as a new Parquet edition and read it back."""
    spark = df.sparkSession
    with new_edition(spark, path) as edition_path:
        df.write.parquet(edition_path)
    return spark.read.schema(df.schema).parquet(edition_path)


def _to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return (F.unix_micros(timestamp).cast("decimal(20, 0)") / 1_000_000).cast(
        "decimal(20, 6)"
    )


def _read_week_documents(spark: SparkSession, path: str) -> DataFrame:
    edition_path = current_edition(spark, path)
    reader = spark.read.schema(_WEEK_CACHE.schema).options(
        mode="DROPMALFORMED", recursiveFileLookup=True
    )
    return (
        reader.json(edition_path) if edition_path else _WEEK_CACHE.empty(spark)
    ).dropna()


def write_week_cache(published_weeks: DataFrame, path: str) -> None:
    """Upsert one document per ranking type from (ranking_type, fetched_at, weeks) rows, preserving other types."""
    spark = published_weeks.sparkSession
    updates = published_weeks.select(
        _to_epoch_seconds("fetched_at"), "weeks", "ranking_type"
    ).toDF(*_WEEK_CACHE.columns)
    documents = updates.unionByName(
        _read_week_documents(spark, path).join(updates, "ranking_type", "left_anti")
    )
    with new_edition(spark, path) as edition_path:
        documents.withColumn("type", F.col("ranking_type")).write.partitionBy(
            "type"
        ).json(edition_path)


@dataclass(frozen=True)
class WeekCache:
    """A TTL cache of published ranking weeks, stored at `path`, with expiry evaluated as of `now`."""

    path: str
    now: datetime
    max_age_hours: float = WEEK_CACHE_TTL_HOURS

    def fresh(self, spark: SparkSession) -> DataFrame:
        """Return (ranking_type, weeks, age_hours) for each ranking type with a valid, unexpired cache entry."""
        age_hours = (
            _to_epoch_seconds(F.lit(to_utc(self.now))) - F.col("fetched_at")
        ).cast("double") / 3600
        documents = _read_week_documents(spark, self.path).filter(
            age_hours <= self.max_age_hours
        )
        return documents.select(
            "ranking_type",
            F.array_compact("dates").alias("weeks"),
            age_hours.alias("age_hours"),
        )


def read_week_cache(
    spark: SparkSession,
    path: str,
    now: datetime,
    max_age_hours: float = WEEK_CACHE_TTL_HOURS,
) -> DataFrame:
    """Explode unexpired cache entries into one row per week, with its 1-based position."""
    fresh_entries = WeekCache(path, now, max_age_hours).fresh(spark)
    weeks = fresh_entries.select(
        "*", F.posexplode("weeks").alias("position", "week_date")
    )
    return weeks.select(
        "ranking_type",
        to_one_based("position").alias("week_no"),
        "week_date",
        "age_hours",
    )


def write_history_export(documents: DataFrame, path: str) -> None:
    """Write each `history_json` value as one UTF-8 line, partitioned by ranking type."""
    with new_edition(documents.sparkSession, path) as edition_path:
        documents.select("ranking_type", "history_json").write.partitionBy(
            "ranking_type"
        ).text(edition_path)


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export, returning each document with its ranking type, player ID and row count."""
    edition_path = current_edition(spark, path)
    reader = spark.read.schema(_HISTORY_EXPORT.schema).options(recursiveFileLookup=True)
    lines = reader.text(edition_path) if edition_path else _HISTORY_EXPORT.empty(spark)
    # Occurs once per row, after the career key fields. It can't match inside a value, where quotes are escaped.
    rank_token = ',"player_rank":'
    key_json = F.concat(F.substring_index("history_json", rank_token, 1), F.lit("}]"))
    return lines.select(
        F.inline(
            F.from_json(
                key_json, "array<struct<ranking_type: string, player_id: string>>"
            )
        ),
        F.regexp_count("history_json", F.lit(rank_token))
        .cast("bigint")
        .alias("row_count"),
        "history_json",
    )
