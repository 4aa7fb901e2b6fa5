"""Tests for the store's guarantees: atomic writes, partition-level overwrites and single-writer locking."""

import os
import re
import time
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_rows,
    collect_rows,
    create_table_df,
    get_physical_plan,
    create_inferred_df,
    write_table,
)
from tourledger.functions.keys import build_key_filter
from tourledger.jobs import publish
from tourledger.plans.inputs import load
from tourledger.sources import store as store_module
from tourledger.sources.files import Folder, AtomicPointer, list_data_files
from tourledger.sources.lock import StoreBusyError, WriterLock
from tourledger.sources.store import ALL_PARTITIONS, Store
from tourledger.sources.tables import PLAYERS, RANKING_PAGES, RANKINGS, STORED_TABLES


def rankings(spark, *rows: str):
    """Build a rankings DataFrame from strings of the form 'type week player'."""
    return create_table_df(
        spark, RANKINGS, [dict(zip(RANKINGS.key, row.split())) for row in rows]
    )


def collect_ranking_keys(df) -> list[str]:
    return sorted(
        " ".join(row[name] for name in RANKINGS.key) for row in collect_rows(df)
    )


def save(store, *rows: str, within=ALL_PARTITIONS) -> None:
    with store.transaction() as transaction:
        transaction.overwrite(RANKINGS, rankings(store.spark, *rows), within)


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_missing_stored_tables_are_empty_but_other_missing_inputs_raise(
    spark, store, tmp_path
):
    for table, loaded_df in zip(
        STORED_TABLES, load(spark, str(tmp_path), *STORED_TABLES)
    ):
        for df in (loaded_df, store.read(table)):
            assert dict(df.dtypes) == table.columns and df.isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load(spark, str(tmp_path), RANKING_PAGES)


def test_reading_corrupt_table_raises(store, tmp_path):
    # Deliberately corrupted for the test.
    Path(PLAYERS.path_in(tmp_path)).write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.adopt(str(tmp_path)).read(PLAYERS).collect()


def test_conform_matches_columns_by_name(spark):
    conformed_df = PLAYERS.conform(
        create_inferred_df(spark, "note height_cm player_id", [("x", 180, "p1")])
    )
    assert conformed_df.dtypes == list(PLAYERS.columns.items())
    assert collect_rows(conformed_df) == [
        dict.fromkeys(PLAYERS.columns) | {"player_id": "p1", "height_cm": 180}
    ]


def test_year_and_type_partitions_are_overwritten_independently(store):
    save(store, "singles 2021 a", "singles 2022 a", "doubles 2021 a")
    save(
        store,
        "singles 2021 b",
        "singles 2023 b",
        within={("singles", 2021), ("singles", 2023)},
    )
    save(store, within={("singles", 2023)})
    assert collect_ranking_keys(store.read(RANKINGS)) == [
        "doubles 2021 a",
        "singles 2021 b",
        "singles 2022 a",
    ]
    assert collect_ranking_keys(
        store.read(RANKINGS, {("singles", 2021), ("doubles",)})
    ) == ["doubles 2021 a", "singles 2021 b"]
    assert len(store.snapshot().folders(RANKINGS, {("singles", 2021)})) == 1

    publish.replace_rankings(
        store,
        "singles",
        publish.read_rankings(store, "singles").filter("player_id = 'b'"),
    )
    assert collect_ranking_keys(store.read(RANKINGS)) == [
        "doubles 2021 a",
        "singles 2021 b",
    ]


def test_read_after_multiple_writes_uses_one_scan_with_partition_pruning(
    store, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    save(store, "singles 2021-12-27 a", "singles 2022-01-03 a", "doubles 2021-12-27 a")
    save(store, "singles 2022-01-03 b", within={("singles", 2022)})
    df = publish.read_rankings(store, "singles", [2021])
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_physical_plan(df)
    )
    assert "= singles" in partition_filters and "= 2021" in partition_filters
    assert collect_ranking_keys(df) == ["singles 2021-12-27 a"]


def test_put_upserts_by_key_and_compaction_only_changes_buckets(spark, store):
    expected = {}
    for batch, player_ids in enumerate(["abc", "ad", "ab", "efghij"]):
        expected |= dict.fromkeys(player_ids, str(batch))
        with store.transaction() as transaction:
            rows = [
                {"player_id": player_id, "player_name": str(batch)}
                for player_id in player_ids
            ]
            transaction.put(PLAYERS, create_table_df(spark, PLAYERS, rows))
        assert sorted(
            store.read(PLAYERS).select("player_id", "player_name").collect()
        ) == sorted(expected.items())
    assert store.snapshot().partitions(PLAYERS) == {(0,): 1, (1,): 1}
    for num_buckets in (1, None):
        publish.compact(Store(spark, store.root, buckets=num_buckets))
        assert store.snapshot().partitions(PLAYERS) == {(0,): 1}
    assert (
        dict(store.read(PLAYERS).select("player_id", "player_name").collect())
        == expected
    )


def test_repeated_appends_are_compacted_without_rewriting_other_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    save(store, "singles 2021 a")
    folders_before = store.snapshot().folders(RANKINGS)
    new_rows = [f"singles 2022-0{month} a" for month in range(1, 5)]
    for row in new_rows:
        with store.transaction() as transaction:
            transaction.append(RANKINGS, rankings(spark, row))
    assert collect_ranking_keys(store.read(RANKINGS)) == ["singles 2021 a", *new_rows]
    assert store.snapshot().folders(RANKINGS, {("singles", 2021)}) == folders_before
    assert len(store.snapshot().folders(RANKINGS, {("singles", 2022)})) == 2


def test_failed_transaction_commits_nothing(spark, store):
    save(store, "singles w1 a")
    with pytest.raises(
        Exception, match="outside the partitions"
    ), store.transaction() as transaction:
        transaction.overwrite(
            PLAYERS, create_table_df(spark, PLAYERS, [{"player_id": "a"}])
        )
        transaction.overwrite(RANKINGS, rankings(spark, "doubles w1 b"), {("singles",)})
    assert collect_ranking_keys(store.read(RANKINGS)) == ["singles w1 a"]
    assert store.read(PLAYERS).isEmpty()
    assert len(store.unused_folders(PLAYERS)) == 1


def test_partition_check_ignores_rows_filtered_out_by_join(spark, store):
    save(store, "singles w1 a", "doubles w1 b")
    player_ids_df = create_inferred_df(spark, "player_id", [("a",)])
    publish.replace_rankings(
        store, "singles", store.read(RANKINGS).join(player_ids_df, "player_id")
    )
    assert collect_ranking_keys(store.read(RANKINGS)) == [
        "doubles w1 b",
        "singles w1 a",
    ]


def test_overwrite_rejects_missing_columns(spark, store):
    with pytest.raises(
        ValueError, match="player_name"
    ), store.transaction() as transaction:
        transaction.overwrite(PLAYERS, create_inferred_df(spark, "player_id", [("a",)]))


def test_reads_have_snapshot_isolation(store):
    save(store, "singles w1 a")
    snapshot_df = store.read(RANKINGS)
    save(store, "singles w1 b")
    assert collect_ranking_keys(snapshot_df) == ["singles w1 a"]


def test_first_write_stops_referencing_adopted_files_without_modifying_them(
    spark, store, tmp_path
):
    write_table(
        tmp_path,
        RANKINGS,
        collect_rows(rankings(spark, "singles 2021 a", "singles 2022 a")),
    )
    original_bytes = Path(RANKINGS.path_in(tmp_path)).read_bytes()
    save(store.adopt(str(tmp_path)), "singles 2021 b", within={("singles", 2021)})
    assert Path(RANKINGS.path_in(tmp_path)).read_bytes() == original_bytes
    assert all(
        folder.startswith(store.root) for folder in store.snapshot().folders(RANKINGS)
    )
    assert collect_ranking_keys(*load(spark, store.root, RANKINGS)) == [
        "singles 2021 b",
        "singles 2022 a",
    ]


def test_shallow_clone_shares_unmodified_partitions_with_source_store(
    spark, store, tmp_path
):
    save(store, "singles 2021 a", "singles 2022 a")
    clone = Store(spark, str(tmp_path / "copy"), buckets=1).adopt(store.root)
    save(clone, "singles 2021 b", within={("singles", 2021)})
    assert collect_ranking_keys(clone.read(RANKINGS)) == [
        "singles 2021 b",
        "singles 2022 a",
    ]
    assert collect_ranking_keys(store.read(RANKINGS)) == [
        "singles 2021 a",
        "singles 2022 a",
    ]
    assert (
        len(
            set(clone.snapshot().folders(RANKINGS))
            & set(store.snapshot().folders(RANKINGS))
        )
        == 1
    )


def test_key_filter_handles_special_characters(spark):
    special_text = "it's \\n ${env:HOME} $1 \\% \n 𝒳"
    df = create_table_df(
        spark,
        RANKINGS,
        [
            {"ranking_type": special_text, "week_date": week}
            for week in (special_text, "other")
        ],
    )
    assert (
        df.filter(
            build_key_filter(RANKINGS.key, {(special_text, special_text)})
        ).count()
        == 1
    )


def test_arbitrary_type_and_week_strings_round_trip(spark, store):
    rows = [
        {"ranking_type": text, "week_date": text}
        for text in ("", "a/b=c%", "-123", "𝒳", "other")
    ]
    with store.transaction() as transaction:
        transaction.put(RANKINGS, create_table_df(spark, RANKINGS, rows))
    assert_same_rows(store.read(RANKINGS), create_table_df(spark, RANKINGS, rows))


def test_pointer_recovers_from_crash_during_directory_rollover(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("at/000000000/000000000999", "old")
    folder.write_text("at/000000001/draft-stopped", "ne")
    pointer = AtomicPointer(folder, "at")
    stale_pointer = AtomicPointer(folder, "at")
    assert pointer.text == "old"
    pointer.advance("new")
    with pytest.raises(FileExistsError):
        stale_pointer.advance("late")
    assert AtomicPointer(folder, "at").text == "new"


def test_lock_rejects_concurrent_writer(spark, store):
    other_writer = Store(spark, store.root, wait_seconds=0)
    with store.locked():
        save(store, "singles w1 a")
        with pytest.raises(StoreBusyError):
            save(other_writer, "singles w1 b")
    save(other_writer, "singles w1 c")
    assert collect_ranking_keys(store.read(RANKINGS)) == ["singles w1 c"]


def test_active_lock_holder_renews_lease(spark, tmp_path):
    holder, contender = (
        WriterLock(Folder(spark, str(tmp_path)), wait_seconds=0, lease_seconds=4)
        for _ in range(2)
    )
    with holder.held():
        time.sleep(4.5)
        with pytest.raises(StoreBusyError), contender.held():
            pass


def test_expired_lock_is_taken_over_and_stale_writer_cannot_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stalled_transaction:
        stalled_transaction.overwrite(RANKINGS, rankings(spark, "singles w1 stalled"))
        (lock_file,) = to_local_path(store.root).glob("_locks/*.claim")
        os.utime(lock_file, (1, 1))
        save(Store(spark, store.root, wait_seconds=0), "singles w1 successor")
    assert collect_ranking_keys(store.read(RANKINGS)) == ["singles w1 successor"]


def test_inventory_matches_files_on_disk(spark, store, folders):
    publish.publish(store, *load(spark, folders["sample"], *STORED_TABLES))
    snapshot = store.snapshot()
    inventory = collect_rows(publish.build_file_inventory(snapshot))
    assert {row["dataset"] for row in inventory} == set(publish.DATASETS)
    for row in inventory:
        dataset_folders = snapshot.folders(*publish.DATASETS[row["dataset"]])
        sizes = [
            path.stat().st_size
            for folder in dataset_folders
            for path in to_local_path(folder).glob("*.parquet")
        ]
        assert (row["file_count"], row["size_bytes"]) == (len(sizes), sum(sizes))
        assert row["size_text"] == f"{sum(sizes) / 1024:.1f} KB"
        assert row["row_count"] == spark.read.parquet(*dataset_folders).count()


def test_list_data_files_is_empty_for_missing_folder(spark, tmp_path):
    assert list_data_files(spark, [str(tmp_path / "nowhere")]).isEmpty()


def test_upsert_joins_only_stored_rows_from_affected_weeks(spark, store, monkeypatch):
    def make_rows(weeks: list, points: int) -> list[dict]:
        return [
            {
                "ranking_type": "singles",
                "week_date": week,
                "player_id": "a",
                "points": points,
            }
            for week in weeks
        ]

    def lookup_spy(stored_df, *args):
        joined_row_counts.append(stored_df.count())
        return original_lookup(stored_df, *args)

    original_lookup = store_module.lookup
    joined_row_counts = []
    changed_weeks = ["2021-01-01", None]
    other_weeks = [f"2021-02-{day}" for day in range(10, 20)]
    monkeypatch.setattr(store_module, "lookup", lookup_spy)
    with store.transaction() as transaction:
        transaction.overwrite(
            RANKINGS,
            create_table_df(spark, RANKINGS, make_rows(changed_weeks + other_weeks, 1)),
        )
        transaction.put(
            RANKINGS,
            create_table_df(spark, RANKINGS, make_rows(changed_weeks, 2)),
            order=["points"],
        )
    assert joined_row_counts == [2, 2]
    assert_same_rows(
        store.read(RANKINGS),
        create_table_df(
            spark, RANKINGS, make_rows(changed_weeks, 2) + make_rows(other_weeks, 1)
        ),
    )
