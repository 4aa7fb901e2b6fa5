"""Learn a toxicity lexicon, in any language, from texts labelled as toxic or clean."""

import math
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import bounded_sample
from tourledger.llm.sketches import band_keys, compute_similarity_sketches
from tourledger.llm.tasks import WorkerLocal, as_objects, apply_text_udf
from tourledger.llm.toxicity import (
    LISTED_ODDS,
    SEED_TERMS,
    WORD,
    Lexicon,
    ToxicityScorer,
    normalize_spelling,
    score_text_column,
)
from tourledger.llm.words import Words
from tourledger.operators.joins import broadcast_if_small
from tourledger.scratch import checkpoint, materialize

# Assumed fraction of a toxic term's uses that are in clean texts, and the prior odds that a word is a toxic term.
_CLEAN_USAGE_RATE = 0.02
_BASE_PRIOR_ODDS = 3e-4
_SEED_PRIOR_ODDS = 100.0

# Words below the minimum odds are excluded. The cap keeps a text from being flagged just for quoting a term.
_LEAST_ODDS, _MOST_ODDS = 0.25, 30.0

# With this many bands of two bins, near-duplicates almost certainly collide in at least one.
_LSH_BANDS = 8

_CALIBRATION_SWEEPS = 100


def _compute_lsh_buckets(texts: pa.Array) -> list:
    sketches = compute_similarity_sketches(
        *Words.of(pc.ascii_lower(texts)).shingle_sets(5), size=2 * _LSH_BANDS
    )
    return [list(band_keys(sketches, _LSH_BANDS))]


def _distinct_words(texts: pa.Array) -> list:
    return [
        [
            list(set(WORD.findall(normalize_spelling(text))))
            for text in as_objects(texts)
        ]
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example among near-duplicates with the same label, as they would inflate the word counts."""
    with_ids = examples.withColumn("example", F.xxhash64("doc_id", "text"))
    buckets = apply_text_udf(
        F.col("text"), "buckets array<long>", _compute_lsh_buckets
    )["buckets"]
    bucketed = with_ids.select(
        "example", "toxic", F.explode_outer(buckets).alias("bucket")
    )
    first_per_bucket = bucketed.groupBy("bucket", "toxic").agg(
        F.min("example").alias("example")
    )
    first_in_all_bands = (
        first_per_bucket.groupBy("example").count().filter(F.col("count") == _LSH_BANDS)
    )
    return with_ids.join(broadcast_if_small(first_in_all_bands), "example", "left_semi")


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts that contain each `word`."""
    words = apply_text_udf(F.col("text"), "words array<string>", _distinct_words)[
        "words"
    ]
    exploded = examples.select("toxic", F.explode_outer(words).alias("word"))
    counts = exploded.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    return materialize(counts, "word-tallies")


def _toxicity_odds(toxic_rate: float, is_seed: Column) -> Column:
    """Return the posterior probability that a word is a toxic term times the toxic fraction of its texts, as odds."""
    toxic, clean = F.col("toxic"), F.col("clean")
    evidence = toxic * math.log(
        (1 - _CLEAN_USAGE_RATE) / toxic_rate
    ) + clean * math.log(_CLEAN_USAGE_RATE / (1 - toxic_rate))
    log_odds = evidence + F.log(
        F.when(is_seed, _SEED_PRIOR_ODDS).otherwise(_BASE_PRIOR_ODDS)
    )
    prob = (1 + F.tanh(log_odds / 2)) / 2 * (toxic + 1) / (toxic + clean + 2)
    return F.least(prob / (1 - prob), F.lit(_MOST_ODDS))


def fit_calibration(
    signals: np.ndarray, labels: np.ndarray, initial: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent, regularised towards `initial` for stability on small samples.

    Each weight is capped at its initial value, since a lexicon always looks too accurate on its own training data.
    """
    weights = np.array(initial)
    for _ in range(_CALIBRATION_SWEEPS):
        for i, signal in enumerate(signals.T):
            probs = (1 + np.tanh(signals @ weights / 2)) / 2
            step = (signal @ (probs - labels) + weights[i] - initial[i]) / (
                signal**2 @ (probs * (1 - probs)) + 1
            )
            weights[i] = min(weights[i] - np.clip(step, -0.1, 0.1), initial[i])
    return tuple(weights.tolist())


def _score_matching_rows(df: DataFrame, column: str, lexicon: Lexicon) -> DataFrame:
    """Return the rows where `column` matches the lexicon, with the scoring result in `verdict`."""
    verdict = score_text_column(
        F.col(column), WorkerLocal(df.sparkSession, ToxicityScorer(lexicon))
    )
    # Use explode because a row filter could be pushed down past the scoring UDF, which would then run twice.
    return df.withColumn(
        "verdict",
        F.explode(F.filter(F.array(verdict), lambda result: result["n_matches"] > 0)),
    )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    matched = (
        _score_matching_rows(examples, "text", lexicon)
        .select("verdict.signals", "toxic")
        .toArrow()
    )
    signals = (
        pc.list_flatten(matched["signals"])
        .to_numpy()
        .reshape(-1, len(lexicon.calibration))
    )
    return replace(
        lexicon,
        calibration=fit_calibration(
            signals, matched["toxic"].to_numpy(), lexicon.calibration
        ),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Iterable[str] = SEED_TERMS,
    max_examples: int = 20_000,
    max_words: int = 10_000,
) -> Lexicon:
    """Learn toxic terms, an allowlist and calibration weights from at most `max_examples` labels (doc_id, toxic).

    The allowlist holds harmless words that would otherwise match a term. Learned terms and allowlisted
    words are each limited to the `max_words` most frequent. Null labels and ids are ignored, and an id
    with both labels is toxic. If either class has no examples, the seed lexicon is returned.
    """
    seed_lexicon = Lexicon.of(seeds)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean"))
    )
    sampled_labels = checkpoint(
        bounded_sample(doc_labels.toDF("doc_id", "toxic"), max_examples)
    )
    examples = _deduplicate_examples(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    word_counts = _count_words_by_label(examples)
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return seed_lexicon
    is_seed = F.col("word").isin(list(seed_lexicon.odds))
    has_clean_uses = F.col("clean") > 0
    odds = _toxicity_odds(total_toxic / (total_toxic + total_clean), is_seed)

    def collect_top_word_odds(words: DataFrame) -> dict[str, float]:
        top_words = words.orderBy(F.expr("toxic + clean").desc(), "word").limit(
            max_words
        )
        return dict(top_words.select("word", odds).collect())

    # Lower a seed term's odds only if it appears in clean texts, not just because it is rare.
    should_update = F.when(is_seed, has_clean_uses | (odds > LISTED_ODDS)).otherwise(
        odds >= _LEAST_ODDS
    )
    candidates = seed_lexicon.odds | collect_top_word_odds(
        word_counts.filter(should_update)
    )
    terms = {term: value for term, value in candidates.items() if value >= _LEAST_ODDS}
    clean_matches = collect_top_word_odds(
        _score_matching_rows(word_counts.filter(has_clean_uses), "word", Lexicon(terms))
    )
    return _calibrate_lexicon(
        Lexicon(terms, frozenset(clean_matches.keys() - terms.keys())), examples
    )
