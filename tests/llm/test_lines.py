import random

import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.brute_force import sha256, without_common_lines
from tests.llm.texts import EDGE_CASE_ROWS, collect_column, create_documents_df
from tourledger.llm import queries
from tourledger.llm.lines import LineIndex, LineRule, remove_common_lines

SHORT_LINE_RULE = LineRule(min_chars=4, min_documents=3)


def _make_mixed_rows(count: int) -> list:
    rng = random.Random(0)
    lines = [
        "",
        "abc",
        "Home",
        " HOME\t\r",
        "École",
        "école",
        "🎾🎾🎾",
        "🎾🎾🎾🎾",
        *(f"line {i}" for i in range(60)),
    ]
    ids = [None, *range(-5, count)]
    return [
        (
            rng.choice(ids),
            "\n".join(["footer", *rng.choices(lines, k=rng.randint(0, 6))]),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, as_on_a_cluster, batches):
    rows = _make_mixed_rows(70) + EDGE_CASE_ROWS
    result = remove_common_lines(
        create_documents_df(spark, rows), SHORT_LINE_RULE, batches
    )
    assert_same_rows(result, without_common_lines(rows, 4, 3))


def test_max_doc_id_keeps_all_occurrences_and_duplicate_ids_count_once(spark):
    rows = [
        (1, "menu\nrare"),
        (2, "MENU\nrare"),
        (2, "MENU\nrare"),
        (3, "menu\n menu "),
        (0, "menu"),
    ]
    result = remove_common_lines(
        create_documents_df(spark, rows), SHORT_LINE_RULE, batches=1
    )
    assert collect_column(result, "text") == [
        "",
        "rare",
        "rare",
        "rare",
        "menu\n menu ",
    ]


def test_incremental_index_persists_compacts_and_ignores_replayed_batches(
    spark, tmp_path
):
    rows = _make_mixed_rows(60)
    batches = [rows[:15], rows[45:], rows[15:30], rows[30:45], rows[45:]]
    levels = []
    for batch in batches:
        index = LineIndex(spark, str(tmp_path), SHORT_LINE_RULE)
        index.add(create_documents_df(spark, batch))
        levels.append(sorted(index.levels.values()))

    assert levels == [[0], [1], [0, 1], [2], [0, 2]]
    replayed_segment = min(index.levels, key=index.levels.get)
    assert (
        spark.read.schema("line_hash binary")
        .parquet(str(tmp_path / replayed_segment))
        .count()
        == 0
    )
    assert_same_rows(
        index.strip(create_documents_df(spark, rows)), without_common_lines(rows, 4, 3)
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, str(tmp_path))


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, sample_docs):
    result = queries.common_lines(spark, sample_dir)
    expected = [
        {"kept_sha256": sha256(row.pop("text")), **row}
        for row in without_common_lines(sample_docs)
    ]
    assert_same_rows(result, expected)
    assert any(row["n_dropped"] for row in expected)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
