"""Tests for how often an upsert scans a stored table, and how it handles null and duplicate keys."""

from datetime import date, timedelta

import pytest

from tests.helpers import (
    assert_same_rows,
    create_table_df,
    get_physical_plan,
    write_table,
)
from tourledger.operators import joins
from tourledger.sources.store import Transaction
from tourledger.sources.tables import RANKINGS

WEEKS = [(date(2021, 1, 4) + timedelta(weeks=n)).isoformat() for n in range(150)]
CHANGED_WEEKS = WEEKS[:100:5]


def make_ranking_rows(
    weeks: list, player_id: str | None, points: int | None
) -> list[dict]:
    return [
        {
            "ranking_type": "singles",
            "week_date": week,
            "player_id": player_id,
            "points": points,
        }
        for week in weeks
    ]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a transaction writes."""
    plans, original_write = [], Transaction._write

    def write_spy(transaction, table, df, *args):
        plans.append(get_physical_plan(df))
        return original_write(transaction, table, df, *args)

    monkeypatch.setattr(Transaction, "_write", write_spy)
    return plans


def test_multi_week_upsert_scans_once_each_for_affected_and_unaffected_rows(
    spark, store, tmp_path, written_plans
):
    write_table(tmp_path, RANKINGS, make_ranking_rows(WEEKS, "a", 1))
    store.adopt(str(tmp_path))
    for points in (2, 3):
        with store.transaction() as transaction:
            transaction.put(
                RANKINGS,
                create_table_df(
                    spark, RANKINGS, make_ranking_rows(CHANGED_WEEKS, "a", points)
                ),
                order=["points"],
            )
    assert [plan.count("FileScan") for plan in written_plans] == [2, 2]


def test_large_upsert_partitions_adopted_table_without_extra_scan(
    spark, store, tmp_path, monkeypatch, settings, written_plans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    write_table(tmp_path, RANKINGS, make_ranking_rows(WEEKS, "a", 1))
    with store.adopt(str(tmp_path)).transaction() as transaction:
        transaction.put(
            RANKINGS,
            create_table_df(spark, RANKINGS, make_ranking_rows(CHANGED_WEEKS, "a", 2)),
            order=["points"],
        )
    assert [plan.count("FileScan") for plan in written_plans] == [2]


@pytest.mark.parametrize("most_broadcast", [0, joins.MAX_BROADCAST_ROWS])
def test_upsert_replaces_null_and_duplicate_keys_only_when_matched(
    spark, store, tmp_path, monkeypatch, as_on_a_cluster, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    weeks = [*CHANGED_WEEKS, None, ""]
    unmatched_rows = 2 * (
        make_ranking_rows([*WEEKS, None], "other", 1)
        + make_ranking_rows(WEEKS[1::5], None, 1)
    )
    high_points_rows = make_ranking_rows(weeks, "greater", 9)
    write_table(
        tmp_path,
        RANKINGS,
        unmatched_rows
        + 2
        * (
            high_points_rows
            + make_ranking_rows(weeks, None, None)
            + make_ranking_rows(weeks, "a", 1)
        ),
    )
    store.adopt(str(tmp_path))
    for points in (2, 3):
        upserted_rows = [
            row
            for player_id in (None, "a", "new")
            for row in make_ranking_rows(weeks, player_id, points)
        ]
        updates_df = create_table_df(
            spark, RANKINGS, upserted_rows + make_ranking_rows(weeks, "greater", points)
        )
        with store.transaction() as transaction:
            transaction.put(
                RANKINGS, create_table_df(spark, RANKINGS, []), order=["points"]
            )
            transaction.put(RANKINGS, updates_df, order=["points"])
        assert_same_rows(
            store.read(RANKINGS),
            create_table_df(
                spark, RANKINGS, unmatched_rows + high_points_rows + upserted_rows
            ),
        )
