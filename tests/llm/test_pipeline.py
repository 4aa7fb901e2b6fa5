import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_prose,
)
from tourledger.llm import bpe, queries

FOOTER = "All rights reserved, and none of them is granted to the reader."
BENCHMARK_ITEM = generate_prose(500, 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(100), "quality": [1] * 100}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    expected = {doc_id: generate_prose(doc_id, 100) for doc_id in range(100)}
    with_footer = {doc_id: f"{expected[doc_id]}\n{FOOTER}" for doc_id in range(10, 16)}
    # Deliberately corrupted documents.
    corrupted = {
        doc_id: "!! ".join(generate_prose(doc_id, 50).upper().split())
        for doc_id in range(100, 120)
    }
    duplicates_and_leaks = {
        200: replace_random_words(expected[7], 0, 1),
        201: expected[8],
        202: f"{generate_prose(202, 80)} {BENCHMARK_ITEM}",
    }
    docs = create_documents_df(
        spark, list((expected | with_footer | corrupted | duplicates_and_leaks).items())
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )

    rows = collect_rows(
        bpe.decode(corpus_pipeline.run(spark, folder), queries.load_standard_codec())
    )

    assert {row["doc_id"]: row["decoded"].decode() for row in rows} == expected | {
        15: with_footer[15]
    }
    assert all(
        row["lossless"] and row["n_chars"] == len(row["decoded"].decode())
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns_despite_name_collisions(
    spark, folder, name, stage
):
    extra_columns = (
        "quality",
        "leaks",
        "n_lines",
        "n_dropped",
        "row",
        "row_key",
        "first",
        "_work0",
    )
    docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {column: F.lit("mine") for column in extra_columns}
    )
    result = stage(spark, docs, folder)
    rows = collect_rows(result)
    assert result.dtypes == docs.dtypes
    assert generate_prose(2, 90) in [row["text"] for row in rows]
    assert all(row[column] == "mine" for row in rows for column in extra_columns)


def test_tokenize_encodes_edge_case_rows_losslessly(spark, folder):
    docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "n_tokens", F.lit("mine")
    )
    rows = collect_rows(corpus_pipeline.tokenize(spark, docs, folder))
    assert [row["lossless"] for row in rows] == [True] * len(EDGE_CASE_ROWS)


def test_empty_corpus_returns_empty_result(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
