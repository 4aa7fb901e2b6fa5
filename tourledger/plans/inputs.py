"""Shared inputs for the predefined queries: tables, the working store and the reference time."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tourledger.ingest.worklists import SeasonRange
from tourledger.scratch import new_scratch_path
from tourledger.sources.files import Folder
from tourledger.sources.store import Snapshot, Store
from tourledger.sources.tables import STORED_TABLES, Table

# Fixed default for `now`, so that query results are reproducible.
AS_OF = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)

# Default scope of a refresh.
REFRESH_SEASONS = SeasonRange(2015, AS_OF.year)
REFRESH_PLAYER_LIMIT = 500

# Input bytes per hash bucket in a working store. Buckets are further partitioned by year or day.
_BUCKET_BYTES = 8 * 1024**3


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    try:
        return table.load(spark, data_dir)
    except AnalysisException as error:
        if table not in STORED_TABLES or error.getCondition() != "PATH_NOT_FOUND":
            raise
    return Store(spark, data_dir).read(table)


def load(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Load the given tables from `data_dir`.

    Rankings, players and tournaments fall back to a store in that directory, and are empty if
    they don't exist yet. Any other missing table, or any unreadable one, raises an error.
    """
    return [_load_table(spark, data_dir, table) for table in tables]


def snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return a snapshot that reads the stored tables in `data_dir` in place."""
    return Snapshot.of_folder(spark, data_dir)


def create_working_store(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = ()
) -> Store:
    """Create a store in the shared scratch directory, seeded with the given tables from `data_dir`."""
    num_buckets = Folder(spark, data_dir).size_bytes() // _BUCKET_BYTES + 1
    store = Store(spark, new_scratch_path(spark, "store"), buckets=num_buckets)
    return store.adopt(data_dir, tables) if tables else store
