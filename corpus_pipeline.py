"""Preprocess raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables, and
processes the full output of the previous stage. Each result is materialized before the next stage
starts, so no stage is recomputed, even if executors are lost.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourledger.llm import (
    bpe,
    decontamination,
    lines,
    near_copies,
    quality_model,
    queries,
)
from tourledger.llm.columns import filter_by_operator
from tourledger.scratch import materialize
from tourledger.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all with null or empty text."""
    model = queries.fit_standard_quality_model(docs, sf_dir)
    meets_threshold = F.col("quality") >= queries.SCORE_THRESHOLD
    return filter_by_operator(
        docs, lambda df: quality_model.score_quality(df, model), meets_threshold
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars`. All rows are kept, and null text stays null."""
    stripped_df = lines.remove_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    return stripped_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% shingle similarity, keeping one lowest-id row per cluster. Texts with no words never match."""
    return near_copies.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    benchmark_items = queries.read_benchmark_items(spark, sf_dir)
    return filter_by_operator(
        docs,
        lambda df: decontamination.find_leaks(df, benchmark_items),
        F.size("leaks") == 0,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens` (no tokens if null); `lossless` flags an exact round trip."""
    tokenized_df = bpe.round_trip(docs, queries.load_standard_codec())
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokenized_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Null ids and duplicate rows are handled as documented by each stage's operator, and empty input
    produces empty output. Every stage but the last returns exactly its input columns, regardless of their names.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
