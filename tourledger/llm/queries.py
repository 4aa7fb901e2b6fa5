"""Predefined queries that run each operator with its default settings on the full tables in a data directory.

Texts and token lists are returned as SHA-256 digests, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourledger.llm import (
    bpe,
    decontamination,
    lines,
    near_copies,
    quality_model,
    quality_rules,
    repeats,
    toxicity,
)
from tourledger.llm.columns import text_or_empty
from tourledger.llm.lexicon_learning import learn_lexicon
from tourledger.llm.splitting import Splitter, too_new_for_tiktoken
from tourledger.llm.token_counts import count_tokens, read_pieces

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Scores at or above this threshold are classified as positive (high quality or toxic).
SCORE_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_standard_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the multilingual byte-level BPE codec from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    ranks = bpe.read_ranks(_vocabulary_path(RANK_FILE, tokenizer_dir))
    return bpe.BytePairCodec(ranks, Splitter(unassigned=too_new_for_tiktoken()))


def _in_fold(fold: int, folds: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(fold))


def _is_quality_holdout() -> Column:
    return _in_fold(0, folds=5)


def fit_standard_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_model.QualityModel:
    """Fit a quality model using documents labelled as good as the trusted set, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_model.fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~_is_quality_holdout())
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items. Their text contains both question and answer, so `answer` is null."""
    items = read_table(spark, data_dir, "benchmark")
    return items.select(
        "item_id",
        F.col("text").alias("question"),
        F.lit(None).cast("string").alias("answer"),
    )


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col(score_col) >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
        *extra_cols,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_standard_codec(tokenizer_dir)
    )
    ids_sha256 = F.sha2(
        F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
    ).alias("ids_sha256")
    return encoded.select(
        "doc_id", "n_tokens", ids_sha256, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_model.score_quality(
        docs, fit_standard_quality_model(docs, data_dir)
    )
    return _select_predictions(scored, "quality", _is_quality_holdout())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 400 bytes and return per-document removal statistics."""
    spans = F.col("removed_spans")
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and return per-document removal statistics.

    Each such line is kept in only one document.
    """
    deduplicated = lines.remove_common_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked items, and maximum BM25 score and overlaps."""
    with_leaks = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            F.coalesce(F.array_max(F.col("leaks")[name]), F.lit(0.0)).alias(name)
            for name in metrics
        ),
        "leaks",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation, using the standard vocabulary."""
    pieces = read_pieces(_vocabulary_path(PIECE_FILE, tokenizer_dir))
    with_counts = count_tokens(read_table(spark, data_dir, "documents"), pieces)
    return with_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, lexicon),
        "toxicity",
        held_out,
        "n_matches",
        "n_quoted",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule violations. `base_failed` flags too short or repetitive documents."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_results = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    return rule_results.select(
        "doc_id", *count_cols, base_failed, "kept", "broken_rules"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a shingle similarity threshold of 85%."""
    return near_copies.group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        near_copies.SimilarityConfig(percent=85),
    )
