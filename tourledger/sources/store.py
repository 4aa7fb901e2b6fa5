"""Partitioned Parquet tables with atomic table and partition overwrites.

Overwriting a folder in place loses data if the job fails or reads from that folder. Instead, Spark
writes new partitions alongside the old ones, and a version pointer then commits the active folders.
A job that fails before the commit has no visible effect. Nothing is ever deleted, so concurrent readers
are safe; `Store.unused_folders` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tourledger.functions.keys import Key, format_keys, build_key_filter
from tourledger.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    union_all,
)
from tourledger.operators.merge import keep_last
from tourledger.scratch import checkpoint
from tourledger.sources.files import Folder, AtomicPointer
from tourledger.sources.lock import WriterLock
from tourledger.sources.tables import STORED_TABLES, Table

# Defaults for the writer lock timeout and the number of hash buckets in a new store.
LOCK_TIMEOUT_SECONDS = 3600
BUCKETS = 16

# A partition is compacted into one folder once appends bring it to this many.
MAX_FOLDERS = 32

# Partitions are selected by their column values or a prefix of them. The empty prefix matches all.
ALL_PARTITIONS: frozenset[Key] = frozenset({()})

# By default, Spark pushes IN lists up to this length down to Parquet as individual values for page skipping.
_MAX_SKIPPED_PERIODS = 10

_VERSIONS_DIR = "_versions"
_WRITE_DIR_PREFIX = "/write="


class TableFiles(NamedTuple):
    """A table's manifest entry: its partition `folders` and any adopted unpartitioned file or folder (`plain`)."""

    folders: Sequence[str] = ()
    buckets: int | None = None
    plain: str | None = None


class Batch(NamedTuple):
    """Materialized rows with their target partitions and row count.

    `periods` holds the distinct non-null values of the layout's period column, or None if it has no such column.
    """

    rows: DataFrame
    partitions: frozenset[Key]
    size: int
    periods: frozenset[str] | None = None

    def union(self, other: Batch) -> Batch:
        """Return a batch with the rows of both batches."""
        periods = (
            None
            if None in (self.periods, other.periods)
            else self.periods | other.periods
        )
        df = union_all([self.rows, other.rows])
        return Batch(
            df, self.partitions | other.partitions, self.size + other.size, periods
        )


def _should_use_single_scan(batch: Batch) -> bool:
    """Return whether scanning the batch's periods separately would read rows twice without avoiding a shuffle."""
    return (
        fits_broadcast(batch.size) and len(batch.periods or ()) > _MAX_SKIPPED_PERIODS
    )


def _parse_partition_key(folder: str) -> Key:
    values = (
        segment.partition("=")[2]
        for segment in folder.rpartition(_WRITE_DIR_PREFIX)[2].split("/")[1:]
    )
    return tuple(
        int(value) if value.lstrip("-").isdigit() else value for value in values
    )


def _is_in_partitions(folder: str, partitions: Collection[Key]) -> bool:
    partition = _parse_partition_key(folder)
    return any(partition[:depth] in partitions for depth in range(len(partition) + 1))


def _parse_manifest(manifest_json: str | None) -> dict[str, TableFiles]:
    return {
        name: TableFiles(**files)
        for name, files in json.loads(manifest_json or "{}").items()
    }


class Snapshot:
    """A view of a store's tables at one version, isolated from later writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files: dict[str, TableFiles],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.files = files
        self._new_buckets = buckets or max(
            filter(None, (entry.buckets for entry in files.values())), default=BUCKETS
        )

    @classmethod
    def of_folder(
        cls, spark: SparkSession, path: str, tables: Sequence[Table] = STORED_TABLES
    ) -> Snapshot:
        """Snapshot a folder, resolving each table to `NAME.parquet` if it exists, else to the folder's store, if any."""
        folder = Folder(spark, path)
        plain = {
            table.name: TableFiles(plain=table.file_name)
            for table in tables
            if folder.exists(table.file_name)
        }
        manifest = (
            _parse_manifest(AtomicPointer(folder, _VERSIONS_DIR).text)
            if len(plain) < len(tables)
            else {}
        )
        stored_files = {
            table.name: manifest[table.name]
            for table in tables
            if table.name in manifest
        }
        return cls(spark, folder.uri, stored_files | plain)

    def _files(self, table: Table) -> TableFiles:
        return self.files.get(table.name, TableFiles())

    def _buckets(self, table: Table) -> int:
        return self._files(table).buckets or self._new_buckets

    def _with_partition(self, table: Table, df: DataFrame) -> DataFrame:
        return df.withColumns(table.layout.partition_columns(self._buckets(table)))

    def location(self, folder: str) -> str:
        """Resolve a folder to a full URI. A store's own paths are relative so that it can be moved."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _read_folders(
        self, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        paths_by_base = defaultdict(list)
        for folder in map(self.location, folders):
            paths_by_base[folder.rpartition(_WRITE_DIR_PREFIX)[0]].append(folder)
        return union_all(
            self.spark.read.schema(schema).load(paths, "parquet", basePath=base)
            for base, paths in paths_by_base.items()
        )

    def _read_plain(self, table: Table) -> DataFrame:
        plain = self._files(table).plain
        df = (
            table.read(self.spark, self.location(plain))
            if plain
            else table.empty(self.spark)
        )
        return self._with_partition(table, df)

    def partitions(self, table: Table) -> Counter[Key]:
        """Return the folder count of each written partition."""
        return Counter(map(_parse_partition_key, self._files(table).folders))

    def batch(self, table: Table, df: DataFrame) -> Batch:
        """Checkpoint rows and collect their partitions, count and periods in the same job.

        The table's layout bounds how much is collected to the driver.
        """
        observation = Observation()
        partition = F.struct(
            *table.layout.partition_columns(self._buckets(table)).values()
        )
        metrics = [
            F.collect_set(partition).alias("partitions"),
            F.count("*").alias("size"),
        ]
        if period := table.layout.period:
            metrics.append(F.collect_set(period).alias("periods"))
        df = checkpoint(df.observe(observation, *metrics))
        periods = frozenset(observation.get["periods"]) if period else None
        return Batch(
            df,
            frozenset(map(tuple, observation.get["partitions"])),
            observation.get["size"],
            periods,
        )

    def folders(
        self, table: Table, partitions: Collection[Key] = ALL_PARTITIONS
    ) -> list[str]:
        """Return the folders scanned when reading these partitions; empty if they were never written."""
        folders, _, plain = self._files(table)
        selected_folders = [
            folder for folder in folders if _is_in_partitions(folder, partitions)
        ]
        return [
            self.location(folder) for folder in (*selected_folders, plain) if folder
        ]

    def scan(
        self, table: Table, partitions: Collection[Key] = ALL_PARTITIONS
    ) -> DataFrame:
        """Like `read`, but include the partition columns so that filters on them can prune partitions."""
        folders, _, plain = self._files(table)
        selected_folders = [
            folder for folder in folders if _is_in_partitions(folder, partitions)
        ]
        scans = (
            [self._read_folders(table.schema, selected_folders).drop("write")]
            if selected_folders
            else []
        )
        if plain or not scans:
            scans.append(
                self._read_plain(table).filter(
                    build_key_filter(table.layout.names, partitions)
                )
            )
        return union_all(scans)

    def read(
        self, table: Table, partitions: Collection[Key] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read these partitions with the declared schema. A missing table reads as empty."""
        return self.scan(table, partitions).drop(*table.layout.names)

    def matching(
        self, table: Table, batch: Batch, key: Sequence[str], how: str = "left_semi"
    ) -> DataFrame:
        """Semi-join or anti-join the stored rows in a batch's partitions against the batch on `key`.

        Rows from other periods can't match, so they bypass the join and aren't shuffled for a large batch.
        That requires a second scan, which is skipped for a broadcast batch with many periods.
        """
        batch_keys = broadcast_if_small(batch.rows.select(*key), batch.size)
        stored = self.read(table, batch.partitions)
        period = table.layout.period
        if (
            period not in key
            or batch.periods is None
            or (how == "left_anti" and _should_use_single_scan(batch))
        ):
            return lookup(stored, batch_keys, key, how)
        may_match = F.isnull(period) | build_key_filter(
            [period], [(value,) for value in batch.periods]
        )
        joined = lookup(stored.filter(may_match), batch_keys, key, how)
        return joined.union(stored.filter(~may_match)) if how == "left_anti" else joined


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within the transaction see its own writes.

    Multiple threads may write different tables concurrently. The first write that replaces rows of an
    adopted unpartitioned table also migrates the rest of it to the partitioned layout.
    """

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[Key] = ALL_PARTITIONS
    ) -> DataFrame:
        """Overwrite partitions with `df`, whose rows must belong to them and may be derived from them.

        Returns the rows as written, including any columns beyond the declared ones, such as a merge action.
        """
        was_plain = self._files(table).plain
        written_folders = self._replace(table, df, partitions) if partitions else []
        target_folders = [
            folder
            for folder in written_folders
            if _is_in_partitions(folder, partitions)
        ]
        if len(target_folders) < len(written_folders) and not was_plain:
            raise ValueError(
                f"a row is outside the partitions replaced: {format_keys(partitions)}"
            )
        return (
            self._read_folders(df.schema, target_folders).select(*df.columns)
            if target_folders
            else df.limit(0)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without reading existing data, then compact any partition that has reached `MAX_FOLDERS`."""
        folders, _, plain = self._files(table)
        self.files[table.name] = TableFiles(
            [*folders, *self._write(table, df)], self._buckets(table), plain
        )
        if to_compact := {
            partition
            for partition, count in self.partitions(table).items()
            if count >= MAX_FOLDERS
        }:
            self._replace(table, self.read(table, to_compact), to_compact)

    def put(
        self,
        table: Table,
        df: DataFrame,
        order: Sequence[str] = (),
        removing: Batch | None = None,
    ) -> Batch:
        """Upsert rows with unique keys, rewriting only the affected partitions, and return them as a batch.

        With `order`, a stored row is kept if it sorts after the incoming one. Stored rows in `removing` are deleted.
        """
        incoming = self.batch(table, df)
        changes = incoming.union(removing) if removing else incoming
        if changes.size:
            folders, _, plain = self._files(table)
            # An unpartitioned table is about to be fully rewritten, so one scan covers changed and unchanged partitions.
            overrides = {"partitions": ALL_PARTITIONS} if plain and not folders else {}
            changes = changes._replace(**overrides)
            upserts = incoming.rows.select(*table.columns)
            if order:
                existing = self.matching(
                    table, incoming._replace(**overrides), table.key
                )
                upserts = keep_last(existing.union(upserts), table.key, order)
            unchanged = self.matching(table, changes, table.key, "left_anti")
            # Salt the write: Spark can't split a shuffle block, and with a single scan one may hold a whole partition.
            num_salts = 2 if folders and _should_use_single_scan(changes) else 1
            self._replace(
                table, unchanged.union(upserts), changes.partitions, num_salts
            )
        return incoming

    def drop(self, table: Table) -> None:
        """Remove the table from the manifest. Its files remain for readers of earlier versions."""
        self.files.pop(table.name, None)

    def _replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Key],
        num_salts: int = 1,
    ) -> list[str]:
        folders, _, plain = self._files(table)
        if plain:
            unchanged = self._read_plain(table).filter(
                ~build_key_filter(table.layout.names, partitions)
            )
            df = union_all([df, unchanged.drop(*table.layout.names)])
        written_folders = self._write(table, df, num_salts)
        retained_folders = [
            folder for folder in folders if not _is_in_partitions(folder, partitions)
        ]
        self.files[table.name] = TableFiles(
            retained_folders + written_folders, self._buckets(table)
        )
        return written_folders

    def _write(self, table: Table, df: DataFrame, num_salts: int = 1) -> list[str]:
        """Write rows to new folders, salting each partition into `num_salts` even groups for the write tasks."""
        dtypes = dict(df.dtypes)
        partition_cols = table.layout.names
        if invalid_cols := [
            name for name, dtype in table.columns.items() if dtypes.get(name) != dtype
        ]:
            raise ValueError(
                f"rows for {table.name} lack or mistype {', '.join(invalid_cols)}; conform them first"
            )
        target = f"{table.name}{_WRITE_DIR_PREFIX}w{uuid.uuid4().hex}"
        salt = (
            {"_share": F.pmod(F.xxhash64(*table.key), F.lit(num_salts))}
            if num_salts > 1
            else {}
        )
        rebalanced = (
            self._with_partition(table, df)
            .withColumns(salt)
            .hint("rebalance", *partition_cols, *salt)
        )
        ordered = rebalanced.drop(*salt).sortWithinPartitions(
            *partition_cols, *table.layout.sort_by
        )
        ordered.write.partitionBy(*partition_cols).parquet(self.location(target))
        return Folder(self.spark, self.root).paths(f"{target}/{table.layout.pattern}")


class Store:
    """A folder of versioned tables. A writer waits up to `wait_seconds` to acquire the lock.

    A table's number of hash `buckets` is set when it is first written or compacted, and defaults to that
    of the store's other tables. Choose it so that a partition, such as one bucket of a year's singles
    rankings, is a few hundred megabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        wait_seconds: float = LOCK_TIMEOUT_SECONDS,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.spark, self._buckets = spark, buckets
        self._folder = Folder(spark, path)
        self._lock = WriterLock(self._folder, wait_seconds)
        self.root = self._folder.uri

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version."""
        return Snapshot(
            self.spark,
            self.root,
            _parse_manifest(AtomicPointer(self._folder, _VERSIONS_DIR).text),
            self._buckets,
        )

    def read(
        self, table: Table, partitions: Collection[Key] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read a table, or selected partitions of it, at the latest version."""
        return self.snapshot().read(table, partitions)

    def locked(self) -> AbstractContextManager[None]:
        """Hold the writer lock across multiple transactions."""
        return self._lock.held()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction under the writer lock and commit it if the block exits normally.

        The commit fails if another version was committed meanwhile, so a writer that lost its lease can't overwrite it.
        """
        with self.locked():
            pointer = AtomicPointer(self._folder, _VERSIONS_DIR)
            transaction = Transaction(
                self.spark, self.root, _parse_manifest(pointer.text), self._buckets
            )
            yield transaction
            if transaction.files != _parse_manifest(pointer.text):
                pointer.advance(
                    json.dumps(
                        {
                            name: files._asdict()
                            for name, files in transaction.files.items()
                        }
                    )
                )

    def adopt(self, path: str, tables: Sequence[Table] = STORED_TABLES) -> Store:
        """Register another folder's tables as the current version, without copying or ever modifying their files."""
        source = Snapshot.of_folder(self.spark, path, tables)
        with self.transaction() as transaction:
            for name, (folders, buckets, plain) in source.files.items():
                folder_uris = [source.location(folder) for folder in folders]
                transaction.files[name] = TableFiles(
                    folder_uris, buckets, plain and source.location(plain)
                )
        return self

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders that the latest version doesn't reference: replaced or uncommitted partitions."""
        with self.locked():
            referenced_folders = set(self.snapshot().folders(table))
            written_folders = self._folder.paths(
                f"{table.name}{_WRITE_DIR_PREFIX}*/{table.layout.pattern}"
            )
        return sorted(
            {f"{self.root}/{folder}" for folder in written_folders} - referenced_folders
        )
