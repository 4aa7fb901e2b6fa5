"""Physical plan tests for near-duplicate detection, using synthetic documents."""

from tests.helpers import get_physical_plan
from tests.llm.texts import create_documents_df, replace_random_words, generate_prose
from tourledger import scratch
from tourledger.llm import near_copies


def test_tables_that_scale_with_corpus_are_not_broadcast(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df, purpose):
        plans.append((purpose, get_physical_plan(df)))
        return scratch.materialize(df, purpose)

    monkeypatch.setattr(near_copies, "materialize", record_plan_and_materialize)
    groups = near_copies.group_near_duplicates(
        create_documents_df(
            spark,
            [(i, replace_random_words(generate_prose(0, 300), i, 1)) for i in range(6)],
        )
    )
    assert [row.component_id for row in groups.collect()] == [0] * 6
    assert [
        purpose
        for purpose, plan in [*plans, ("result", get_physical_plan(groups))]
        if "Broadcast" in plan
    ] == []
