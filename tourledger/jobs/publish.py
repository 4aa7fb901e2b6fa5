"""Write full tables to a store and report their disk usage."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.domain import RANKING_TYPES, validate_choices
from tourledger.functions.numbers import size_text
from tourledger.operators.joins import union_with_label, union_all
from tourledger.session import run_concurrently
from tourledger.sources.files import list_data_files
from tourledger.sources.store import ALL_PARTITIONS, Snapshot, Store
from tourledger.sources.tables import (
    PLAYERS,
    RANKINGS,
    STORED_TABLES,
    TOURNAMENTS,
    PLAYERS_WITH_LINEAGE,
    RANKINGS_WITH_LINEAGE,
    TOURNAMENTS_WITH_LINEAGE,
    Table,
)

# Operator-facing datasets: each is a full table or a single ranking type's partitions.
DATASETS = {
    **{f"rankings_{name}": (RANKINGS, frozenset({(name,)})) for name in RANKING_TYPES},
    "players": (PLAYERS, ALL_PARTITIONS),
    "tournaments": (TOURNAMENTS, ALL_PARTITIONS),
}


def read_datasets(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all datasets keyed by name, with an empty DataFrame for any that is missing."""
    return {name: snapshot.read(*spec) for name, spec in DATASETS.items()}


def find_missing_datasets(snapshot: Snapshot) -> list[str]:
    """Return the names of datasets that have no files."""
    return [name for name, spec in DATASETS.items() if not snapshot.folders(*spec)]


def _overwrite_tables(
    store: Store, build_writes: Callable[[Snapshot], Iterable[tuple[Table, DataFrame]]]
) -> None:
    """Atomically overwrite full tables, rebucketing them to the store's bucket count."""
    with store.transaction() as transaction:
        writes = list(build_writes(transaction))
        for table, _ in writes:
            transaction.drop(table)
        actions = [
            partial(transaction.overwrite, table, table.conform(df))
            for table, df in writes
        ]
        run_concurrently(store.spark, actions)


def publish(
    store: Store, rankings: DataFrame, players: DataFrame, tournaments: DataFrame
) -> None:
    """Atomically overwrite the rankings, players and tournaments tables."""
    _overwrite_tables(
        store, lambda _: zip(STORED_TABLES, (rankings, players, tournaments))
    )


def read_rankings(
    store: Store, ranking_type: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read one ranking type, optionally limited to `years`. Both filters use partition pruning."""
    validate_choices("ranking type", [ranking_type], RANKING_TYPES)
    rankings = store.snapshot().scan(RANKINGS).filter(F.col("kind") == ranking_type)
    return (
        rankings if years is None else rankings.filter(F.col("year").isin(list(years)))
    ).select(*RANKINGS.columns)


def replace_rankings(store: Store, ranking_type: str, rankings: DataFrame) -> None:
    """Overwrite one ranking type, leaving the other untouched. The input may derive from the data it replaces."""
    validate_choices("ranking type", [ranking_type], RANKING_TYPES)
    # Validate in a projection: a filter could be pushed down below a join that excludes the other types.
    mismatch_error = F.raise_error(f"a row isn't of the type {ranking_type}")
    validated_type = F.when(
        F.col("ranking_type") == ranking_type, ranking_type
    ).otherwise(mismatch_error)
    with store.transaction() as transaction:
        transaction.overwrite(
            RANKINGS,
            RANKINGS.conform(rankings).withColumn("ranking_type", validated_type),
            {(ranking_type,)},
        )


def compact(store: Store, extra_tables: Sequence[Table] = ()) -> None:
    """Compact the stored tables and `extra_tables` to one folder per partition, using the store's bucket count.

    Fetch lineage is preserved, so running streams aren't affected.
    """
    tables = (
        RANKINGS_WITH_LINEAGE,
        PLAYERS_WITH_LINEAGE,
        TOURNAMENTS_WITH_LINEAGE,
        *extra_tables,
    )
    _overwrite_tables(
        store,
        lambda snapshot: (
            (table, snapshot.read(table))
            for table in tables
            if table.name in snapshot.files
        ),
    )


def data_files(snapshot: Snapshot) -> DataFrame:
    """List each dataset's data files with their sizes and modification times."""
    listings = {
        name: list_data_files(snapshot.spark, snapshot.folders(*spec))
        for name, spec in DATASETS.items()
    }
    return union_with_label("dataset", listings)


def build_file_inventory(snapshot: Snapshot) -> DataFrame:
    """Return each dataset's row count, file count, total size and latest modification time."""
    row_counts = union_with_label(
        "dataset",
        {name: df.groupBy().count() for name, df in read_datasets(snapshot).items()},
    )
    total_bytes = F.zeroifnull(F.sum("size_bytes"))
    return (
        union_all([row_counts, data_files(snapshot)])
        .groupBy("dataset")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("path").alias("file_count"),
            total_bytes.alias("size_bytes"),
            size_text(total_bytes).alias("size_text"),
            F.max("modified_at").alias("modified_at"),
        )
    )
