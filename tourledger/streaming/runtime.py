"""Helpers for reading file streams and merging micro-batches into a store."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tourledger.sources.files import Folder
from tourledger.sources.store import Batch, Store, Transaction
from tourledger.sources.tables import Table

MergeFunction = Callable[[Transaction, DataFrame], None]


def read_file_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's declared schema."""
    if Folder(spark, path).is_file():
        # Spark's streaming file source accepts only directories and globs, so use braces to make the name a glob.
        parent_dir, file_name = posixpath.split(str(path))
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    reader = spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def replay_table(
    spark: SparkSession, table: Table, base_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table's files in place for a backfill, in roughly `num_batches` micro-batches."""
    path = table.path_in(base_dir)
    return read_file_stream(
        spark,
        table,
        path,
        max(round(Folder(spark, path).file_count() / num_batches), 1),
    )


def insert_unseen_rows(
    transaction: Transaction, seen_table: Table, rows: DataFrame
) -> Batch:
    """Insert and return the rows whose keys are not yet in `seen_table`. `rows` must already be deduplicated."""
    incoming = transaction.batch(seen_table, rows.select(*seen_table.columns))
    duplicates = transaction.matching(seen_table, incoming, seen_table.key)
    unseen = transaction.batch(
        seen_table, incoming.rows.join(duplicates, list(seen_table.key), "left_anti")
    )
    if unseen.size:
        transaction.append(seen_table, unseen.rows)
    return unseen


def start_merge_stream(
    stream: DataFrame,
    store: Store,
    checkpoint_name: str,
    merge_fn: MergeFunction,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that merges each micro-batch into the store in its own transaction.

    `every` is the trigger interval, such as '1 minute'. If None, the query processes the available
    files and stops. The checkpoint is kept in the store, so a restarted query resumes where it left off.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.transaction() as transaction:
            merge_fn(transaction, batch)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{checkpoint_name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
