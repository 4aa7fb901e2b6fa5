import zlib

import numpy as np
import pytest

from tests.helpers import collect_rows
from tests.llm.texts import collect_column, create_documents_df, generate_prose
from tourledger.llm import queries
from tourledger.llm.quality_model import (
    estimate_prior,
    fit_quality_model,
    score_quality,
)


def _make_corrupted_text(seed: int) -> str:
    """Generate text with one of three deliberate corruptions, selected by the seed."""
    words = generate_prose(seed, 60).split()
    corruptions = [
        lambda word: f"{word.upper()}!!!",
        lambda word: f"<{word}> |",
        lambda word: f"{word} {word} {word}",
    ]
    return " ".join(map(corruptions[seed % 3], words))


def test_estimate_prior_returns_positive_class_fraction():
    positives = np.array([500, 300, 200, 0, 0])
    negatives = np.array([0, 0, 0, 400, 600])
    assert estimate_prior(positives, 7 * positives + 3 * negatives) == pytest.approx(
        0.7
    )


@pytest.mark.parametrize("n_junk", [0, 450, 3000])
def test_model_detects_low_quality_text_without_negative_labels(spark, n_junk):
    texts = [generate_prose(seed, 30 + seed % 100) for seed in range(3000)] + [
        _make_corrupted_text(seed) for seed in range(n_junk)
    ]
    model = fit_quality_model(
        create_documents_df(spark, list(enumerate(texts))),
        spark.range(0, 3000, 3).toDF("doc_id"),
    )
    eval_texts = [generate_prose(seed, 80) for seed in range(1000, 1030)] + [
        _make_corrupted_text(seed) for seed in range(1000, 1030) if n_junk
    ]

    scores = collect_column(
        score_quality(create_documents_df(spark, list(enumerate(eval_texts))), model),
        "quality",
    )

    assert model.prior == pytest.approx(3000 / len(texts), abs=0.03)
    assert min(scores[:30]) > 0.7 and max(scores[30:], default=0) < 0.3


def test_model_accepts_everything_without_trusted_documents(spark):
    docs = create_documents_df(spark, [(1, _make_corrupted_text(0))])
    assert collect_column(
        score_quality(docs, fit_quality_model(docs, spark.range(5, 9).toDF("doc_id"))),
        "quality",
    ) == [1.0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_per_class_recall_is_high_on_held_out_documents(spark, data_root, scale):
    data_dir = str(data_root / scale)
    rows = collect_rows(
        queries.quality_scores(spark, data_dir).join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) > 0.97
