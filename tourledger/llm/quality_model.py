"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus is an unlabelled mixture of good and bad text. The
class prior, the fraction of good text, is estimated from the whole corpus. The negative-class risk is then
the risk on the mixture minus the positives' contribution. On a sample this difference can fall below zero,
which leads to overfitting, so it is clamped at zero (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import bounded_sample, with_struct_fields
from tourledger.llm.tasks import as_objects, apply_text_udf
from tourledger.llm.words import STOP_WORDS, Words
from tourledger.scratch import materialize

_BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "punctuation": ".,;:",
    "emphasis": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
_WORD_KINDS = {
    "shouted_words": r"^[^\p{Ll}]*\p{Lu}\p{Lu}[^\p{Ll}]*$",
    "bare_symbols": r"^[^\p{L}\p{N}]+$",
    "decorated_words": r"[^\p{L}\p{N}]{3}",
    "overlong_words": r".{25}",
}

# Each feature is a fraction of a text's bytes or words, square-root transformed to stabilise its variance.
FEATURES = (
    *_BYTE_KINDS,
    *_WORD_KINDS,
    "stop_words",
    "echoed_words",
    "repeated_phrases",
)

# Smooth the fractions for short texts by adding this many six-byte words to each denominator.
_PADDING_WORDS = 8

# Slightly overestimating the prior lets low-quality text through, while slightly underestimating it is
# harmless, so the estimate is scaled by this factor before minimising the risk.
_PRIOR_SHRINKAGE = 0.95

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 2e-6
_SCORE_BINS = 1000


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per name in `FEATURES`, computed over each full text."""
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
            for raw in _as_bytes(texts)
        ]
    )
    n_bytes = byte_counts.sum(axis=1) + 6 * _PADDING_WORDS
    words = Words.of(texts)
    masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_KINDS.values()
    ]
    masks.append(pc.is_in(pc.utf8_lower(words.vocabulary), pa.array(STOP_WORDS)))
    word_counts = [
        *(words.total(as_objects(mask)[words.codes]) for mask in masks),
        words.total((words.codes == np.roll(words.codes, -1)) & (words.room > 1)),
        np.maximum(words.counts - 2 - np.diff(words.shingle_sets(3)[1]), 0),
    ]
    return [
        *(
            np.sqrt(byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes)
            for chars in _BYTE_KINDS.values()
        ),
        *(np.sqrt(count / (words.counts + _PADDING_WORDS)) for count in word_counts),
    ]


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return as_objects(texts.cast(pa.large_binary()))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per name in `FEATURES` followed by the bias, and the estimated class prior."""

    weights: tuple[float, ...]
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means more similar to the trusted documents."""
        return _sigmoid(
            np.column_stack(text_features(texts)) @ self.weights[:-1] + self.weights[-1]
        )


# Fallback that accepts every text when there are no positive examples to train on.
_ACCEPT_ALL = QualityModel((0.0,) * len(FEATURES) + (40.0,), prior=1.0)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and a small L2 penalty on all weights except the bias."""
    m = v = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        m = 0.9 * m + 0.1 * grad
        v = 0.99 * v + 0.01 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive vs. unlabelled rows. It ranks well but has no useful decision boundary."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_errors = _sigmoid(-positives @ weights)
        unlabelled_errors = _sigmoid(unlabelled @ weights)
        return unlabelled_errors @ unlabelled / len(
            unlabelled
        ) - positive_errors @ positives / len(positives)

    return _minimise_with_adam(gradient, np.zeros(positives.shape[1]))


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives in the mixture from two histograms of ranker scores, highest bin first.

    Above any score threshold, the mixture's fraction is at least the prior times the positives' fraction.
    The threshold is chosen to minimise the upper confidence bound on their ratio (Garg et al., "Mixture
    proportion estimation and PU learning", 2021).
    """
    positive_tail, mixture_tail = (
        np.cumsum(counts) / counts.sum() for counts in (positive_hist, unlabelled_hist)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_hist, unlabelled_hist)
    )
    cutoffs = np.flatnonzero(positive_tail)
    best_cutoff = cutoffs[
        np.argmin((mixture_tail[cutoffs] + error_bound) / positive_tail[cutoffs])
    ]
    return min(float(mixture_tail[best_cutoff] / positive_tail[best_cutoff]), 1.0)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, start: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss."""

    def mean_score_and_grad(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        (positive_score, positive_grad), (mixture_score, mixture_grad) = (
            mean_score_and_grad(positives, weights),
            mean_score_and_grad(unlabelled, weights),
        )
        negative_class_risk = mixture_score - prior * positive_score
        return -prior * positive_grad + (mixture_grad - prior * positive_grad) * (
            negative_class_risk > 0
        )

    return _minimise_with_adam(gradient, start)


def _score_bin(weights: np.ndarray) -> Column:
    margin = sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights.tolist())
    ) + float(weights[-1])
    return F.floor((1 - F.tanh(margin / 2)) / 2 * _SCORE_BINS)


def _build_feature_matrix(sample: pa.Table) -> np.ndarray:
    """Return the feature matrix with a trailing column of ones for the bias."""
    return np.column_stack([*sample.select(FEATURES).columns, np.ones(sample.num_rows)])


def _cross_fit_class_prior(
    features_df: DataFrame, positives: pa.Table, unlabelled: pa.Table
) -> float:
    """Estimate the prior with two-fold cross-fitting, since a ranker scores its own training positives too highly."""
    score_bins = []
    for fold in (0, 1):
        samples = [
            _build_feature_matrix(sample.filter(pc.field("half") != fold))
            for sample in (positives, unlabelled)
        ]
        score_bins.append(
            _score_bin(fit_ranker(*samples)) if all(map(len, samples)) else F.lit(0)
        )
    bin_counts = features_df.groupBy(F.array(*score_bins)[F.col("half")]).agg(
        F.count("trusted"), F.count("*")
    )
    histograms = np.zeros((2, _SCORE_BINS + 1))
    for score_bin, *counts in bin_counts.collect():
        histograms[:, score_bin] = counts
    return estimate_prior(*histograms)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a quality model from a corpus and the `doc_id`s of documents in it that are known to be good.

    The weights are fitted on at most `max_examples` trusted and `max_examples` unlabelled documents. The
    prior is estimated from all documents. Null, unknown and duplicate trusted ids add no examples.
    If there are no trusted documents, the model accepts everything.
    """
    sampled_ids = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), max_examples
    )
    labels = F.broadcast(sampled_ids.withColumn("trusted", F.lit(True)))
    with_labels = docs.select("doc_id", "text").join(labels, "doc_id", "left")
    features = apply_text_udf(
        F.col("text"), ", ".join(f"{name} float" for name in FEATURES), text_features
    )
    with_folds = with_labels.withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2)))
    features_df = materialize(
        with_struct_fields(with_folds, features).drop("text"), "text-features"
    )
    samples = [
        bounded_sample(df, max_examples).toArrow()
        for df in (features_df.filter("trusted"), features_df)
    ]
    positives, unlabelled = map(_build_feature_matrix, samples)
    if not len(positives):
        return _ACCEPT_ALL
    prior = _cross_fit_class_prior(features_df, *samples)
    weights = minimise_risk(
        positives,
        unlabelled,
        _PRIOR_SHRINKAGE * prior,
        start=fit_ranker(positives, unlabelled),
    )
    return QualityModel(tuple(weights.tolist()), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` score from 0 to 1, based on the text alone. Does not shuffle.

    A null or empty text carries no signal and scores 0. Long texts are not truncated. Rows with null ids
    and duplicate rows are scored normally, and an existing `quality` column is replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(texts) * (pc.binary_length(texts).to_numpy() > 0)]

    return with_struct_fields(
        docs, apply_text_udf(F.col("text"), "quality double", score_batch)
    )
