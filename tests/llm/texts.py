"""Synthetic documents for testing the text operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import collect_rows

Row = tuple[int | None, str | None]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu pé gü".split()
    stop_words = "the of and to a in is that".split()

    def generate_word() -> str:
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return word + rng.choices(["", ",", "."], [12, 1, 1])[0]

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and null, empty, whitespace-only, single-word and very long texts.
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, generate_prose(1, 120)),
    (4, generate_prose(1, 120)),
    (4, generate_prose(2, 90)),
    (None, generate_prose(3, 100)),
    (None, None),
    (-7, "x" * 50_000),
    (2**62, generate_prose(4, 40_000)),
    (9, "Ünïcödé 字 🎾 é\x00 ß İ"),
]


def create_documents_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row["doc_id"])
    ]
