"""Contract tests for all document operators: edge-case rows, empty input and column name collisions."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tourledger.llm import (
    bpe,
    decontamination,
    lines,
    quality_model,
    quality_rules,
    repeats,
    token_counts,
    toxicity,
)
from tourledger.llm.lexicon_learning import learn_lexicon

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _find_leaks(docs):
    items = docs.sparkSession.createDataFrame(
        [(1, generate_prose(1, 30), None)],
        "item_id long, question string, answer string",
    )
    return decontamination.find_leaks(docs, items)


def _score_toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") == 9).cast("int").alias("toxic"))
    return toxicity.score_toxicity(docs, learn_lexicon(docs, labels))


# Each entry pairs an operator with its expected output column values for null or empty text.
OPERATORS = {
    "bpe": (
        lambda docs: bpe.encode(docs, bpe.BytePairCodec(SINGLE_BYTE_RANKS)),
        {"token_ids": [], "n_tokens": 0},
    ),
    "quality_model": (
        lambda docs: quality_model.score_quality(
            docs, quality_model.fit_quality_model(docs, docs)
        ),
        {"quality": 0.0},
    ),
    "repeats": (
        repeats.remove_repeats,
        {"n_bytes": 0, "removed_spans": [], "kept_bytes": b""},
    ),
    "lines": (
        lambda docs: lines.remove_common_lines(docs, batches=2),
        {"n_lines": 1, "n_dropped": 0},
    ),
    "decontamination": (_find_leaks, {"leaks": []}),
    "token_counts": (
        lambda docs: token_counts.count_tokens(docs, {" the": -1.0, "xx": -2.0}),
        {"n_pretokens": 0, "n_tokens": 0, "log_probability": 0.0},
    ),
    "toxicity": (
        _score_toxicity,
        {"toxicity": 0.0, "n_matches": 0, "n_quoted": 0, "terms": []},
    ),
    "quality_rules": (
        quality_rules.apply_rules,
        dict.fromkeys(quality_rules.COUNTS, 0)
        | {"broken_rules": ["too_short"], "kept": False},
    ),
}

INTERNAL_COLUMN_NAMES = "row_key _work0 _WORK1 row content anchor start spans line holder batch dropped".split()
INTERNAL_COLUMN_NAMES += "trusted half toxic word example verdict".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_rows_and_columns(spark, name):
    operator, defaults = OPERATORS[name]
    docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {column: F.lit("mine") for column in [*INTERNAL_COLUMN_NAMES, *defaults]}
    )
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "dotted.name": F.lit(1)}
    )

    result = operator(docs)
    rows = collect_rows(result)

    assert sorted(result.columns) == sorted(docs.columns)
    assert_same_rows(
        [{key: row[key] for key in row.keys() - defaults} for row in rows],
        docs.drop(*defaults),
    )
    assert [{key: row[key] for key in defaults} for row in rows if not row["text"]] == [
        defaults
    ] * 3
    duplicates = [row for row in rows if row["text"] == generate_prose(1, 120)]
    assert duplicates[0] == duplicates[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, defaults = OPERATORS[name]
    result = operator(create_documents_df(spark, []))
    assert collect_rows(result) == [] and set(result.columns) == {
        "doc_id",
        "text",
        *defaults,
    }
