"""Test that full-history queries scale their number of shuffle partitions with the row count."""

import re

import pytest

from tests.helpers import assert_same_rows, get_physical_plan, read_table, run_sql
from tourledger.operators import partitioning
from tourledger.plans.catalog import discover_queries
from tourledger.plans.equivalent_sql import load_equivalent_sql
from tourledger.sources.tables import RANKINGS

NUM_TASKS = 10


@pytest.fixture
def checked_plan(spark, folders, as_on_a_cluster, monkeypatch):
    """Provide a function that runs a query, checks it against its equivalent SQL and returns its physical plan.

    `ROWS_PER_TASK` is lowered so that the ranking history needs at least `NUM_TASKS` tasks.
    """
    folder = folders["odd"]
    monkeypatch.setattr(
        partitioning, "ROWS_PER_TASK", len(read_table(folder, RANKINGS)) // NUM_TASKS
    )

    def run_and_check(query_name: str) -> str:
        result_df = discover_queries()[query_name](spark, folder)
        assert_same_rows(
            result_df, run_sql(folder, load_equivalent_sql()[query_name]).to_pylist()
        )
        return get_physical_plan(result_df)

    return run_and_check


def count_player_shuffle_tasks(plan: str) -> int:
    """Return the partition count of the last shuffle on `player_id`."""
    return int(re.search(r"hashpartitioning\([^()]*player_id[^()]* (\d+)\)", plan)[1])


def test_country_strength_partitions_scale_with_row_count(checked_plan):
    assert count_player_shuffle_tasks(checked_plan("country_strength")) >= NUM_TASKS


def test_weekly_rank_movers_partitions_scale_with_row_count(checked_plan):
    assert count_player_shuffle_tasks(checked_plan("weekly_rank_movers")) >= NUM_TASKS


def test_requested_histories_partitions_scale_with_row_count(checked_plan):
    assert count_player_shuffle_tasks(checked_plan("requested_histories")) >= NUM_TASKS


def test_rank_by_age_curve_partitions_scale_with_row_count(checked_plan, monkeypatch):
    histograms = []
    monkeypatch.setattr(
        "tourledger.analytics.careers.checkpoint",
        lambda df: histograms.append(df) or df,
    )
    checked_plan("rank_by_age_curve")
    assert count_player_shuffle_tasks(get_physical_plan(*histograms)) >= NUM_TASKS
