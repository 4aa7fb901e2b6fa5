"""Tests that PageRank keeps scores on the executors and splits a high-degree node's groups into chunks."""

import pytest

from tests.helpers import get_physical_plan, create_inferred_df
from tourledger import scratch
from tourledger.operators import graphs


def test_star_graph_is_scored_without_broadcasting_scores(spark, monkeypatch):
    plans, num_leaves = [], 30

    def checkpoint_and_record_plan(df):
        checkpointed_df = scratch.checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpoint", checkpoint_and_record_plan)
    monkeypatch.setattr(graphs, "_GROUPS_PER_LIST", 4)
    memberships_df = create_inferred_df(
        spark,
        "group_id node",
        [(i, node) for i in range(num_leaves) for node in (-1, i)],
    )
    scores = dict(
        graphs.group_pagerank(memberships_df, 3, 0.85).select("node", "score").collect()
    )
    hub_score = leaf_score = uniform_score = 1 / (num_leaves + 1)
    for _ in range(3):
        hub_score, leaf_score = (
            0.15 * uniform_score + 0.85 * num_leaves * leaf_score,
            0.15 * uniform_score + 0.85 * hub_score / num_leaves,
        )
    assert scores == pytest.approx(
        {-1: hub_score} | dict.fromkeys(range(num_leaves), leaf_score), rel=1e-12
    )
    assert not any("Broadcast" in plan for plan in plans)
