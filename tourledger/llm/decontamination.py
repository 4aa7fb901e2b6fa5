"""Detect benchmark contamination in training text.

Benchmark items are indexed for BM25 with word n-grams as terms, since unigrams do not capture word
order. Each text is split into passages that overlap by the length of the longest item, and each passage
is used as a query. An item's threshold is a lower bound on the score of any passage that could pass the
subsequent question and answer overlap check, so retrieval prunes candidates without false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.llm.bm25 import InvertedIndex, compute_term_weights
from tourledger.llm.tasks import WorkerLocal, as_objects, apply_text_udf
from tourledger.llm.words import Words
from tourledger.scratch import checkpoint

_LEAKS_SCHEMA = "array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>>"
_MIN_STRIDE_WORDS = 64

# Strip invisible characters, replace punctuation with spaces, and treat each Han character as a word.
_NORMALIZATION_RULES = (
    (r"\p{Cf}", ""),
    (r"[^\p{L}\p{M}\p{N} ]", " "),
    (r"\p{Han}", r" \0 "),
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    Matching ignores case, punctuation, whitespace, soft hyphens and Unicode normalization form. Chinese
    and Japanese have no spaces, so each Han character counts as a word.

    An item's word is *matched* if it is part of an n-gram of `run_words` words that also occurs in the
    passage; a shorter question or answer also matches if it occurs in full. The item leaks if the matched
    fractions of its question and answer both reach `min_overlap`, or if the passage contains `excerpt_words`
    consecutive words of it. Index terms are n-grams of `term_words` words.
    """

    min_overlap: float = 0.6
    run_words: int = 5
    excerpt_words: int = 13
    term_words: int = 2

    def __post_init__(self):
        if not (
            0 < self.min_overlap <= 1
            and 0 < 2 * self.term_words - 1 <= self.run_words <= self.excerpt_words
        ):
            raise ValueError(
                "a run must be about twice as long as a term and no longer than an excerpt"
            )

    def least_score(self, weights: np.ndarray) -> float:
        """Return a lower bound on the score of a leaking passage, given an item's term weights in order."""
        term_overlap = self.term_words - 1
        min_words = self.min_overlap * (len(weights) + term_overlap)
        # Each contiguous matched span has `term_overlap` fewer terms than words; two may be a short question and answer.
        min_terms = max(
            math.floor(min_words * (1 - term_overlap / self.run_words))
            - 2 * term_overlap,
            1,
        )
        excerpt_terms = self.excerpt_words - term_overlap
        prefix_sums = np.append(0, np.cumsum(weights))
        excerpt_scores = prefix_sums[excerpt_terms:] - prefix_sums[:-excerpt_terms]
        return excerpt_scores.min(initial=np.sort(weights)[:min_terms].sum())


def _normalize_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.of(texts)


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item. `words` holds the question followed by the answer, which begins at `answer_start`."""

    item_id: int | None
    words: list[str]
    answer_start: int

    def overlaps(self, passage: str, rule: LeakRule) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios, or None if no leak. Passage words must be space-padded."""
        n_words = len(self.words)

        def contains_span(start: int, stop: int) -> bool:
            return f" {' '.join(self.words[start:stop])} " in passage

        qa_spans = [(0, self.answer_start), (self.answer_start, n_words)]
        matched = np.zeros(n_words, bool)
        for start, stop in [
            *qa_spans,
            *((i, i + rule.run_words) for i in range(n_words - rule.run_words + 1)),
        ]:
            if contains_span(start, stop):
                matched[start:stop] = True
        if not matched.any():
            return None
        question, answer = (
            float(matched[start:stop].mean()) for start, stop in qa_spans
        )
        excerpt_matches = (
            contains_span(i, i + rule.excerpt_words)
            for i in range(n_words - rule.excerpt_words + 1)
        )
        return (
            (question, answer)
            if min(question, answer) >= rule.min_overlap or any(excerpt_matches)
            else None
        )


class LeakFinder:
    """Searches texts for benchmark items, given as a table of (item_id, question, answer) with no null text."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule, self._items, terms = rule, [], []
        questions, answers = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("question", "answer")
        )
        words = _normalize_words(pc.binary_join_element_wise(questions, answers, " "))
        tokens = as_objects(words.vocabulary)[words.codes].tolist()
        hashes = words.run_hashes(rule.term_words)
        item_metadata = zip(
            items["item_id"].to_pylist(),
            _normalize_words(questions).counts.tolist(),
            pairwise(words.bounds),
        )
        for item_id, question_len, (start, stop) in item_metadata:
            if (n_words := stop - start) >= rule.run_words:
                self._items.append(
                    _BenchmarkItem(
                        item_id,
                        tokens[start:stop],
                        (
                            question_len
                            if 0 < question_len < n_words
                            else n_words * 2 // 3
                        ),
                    )
                )
                terms.append(hashes[start : stop - rule.term_words + 1])
        if terms:
            weights = compute_term_weights(terms)
            self._index = InvertedIndex(
                terms, weights, list(map(rule.least_score, weights))
            )
            self._stride = max(
                _MIN_STRIDE_WORDS, *(len(item.words) for item in self._items)
            )

    def _retrieved(
        self, words: Words
    ) -> Iterator[tuple[int, slice, _BenchmarkItem, float]]:
        """Yield candidates as (text index, passage slice, item, score). A passage's id is its first word's offset."""
        positions, term_ids = self._index.known_terms(
            words.run_hashes(self._rule.term_words)
        )
        text_starts = np.repeat(words.bounds[:-1], words.counts)[positions]
        stride_starts = positions - (positions - text_starts) % self._stride
        passage_starts = np.append(
            stride_starts, np.maximum(stride_starts - self._stride, text_starts)
        )
        for start, item_idx, score in self._index.search_many(
            passage_starts, np.tile(term_ids, 2)
        ):
            text_idx = np.searchsorted(words.bounds, start, side="right") - 1
            yield text_idx, slice(
                start, min(start + 2 * self._stride, words.bounds[text_idx + 1])
            ), self._items[item_idx], score

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return (item_id, score, question overlap, answer overlap) of the best passage per item id."""
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        if self._items:
            words = _normalize_words(texts)
            vocabulary = as_objects(words.vocabulary)
            for text_idx, passage, item, score in self._retrieved(words):
                if overlaps := item.overlaps(
                    f" {' '.join(vocabulary[words.codes[passage]])} ", self._rule
                ):
                    match = (sum(overlaps), score, *overlaps)
                    best_matches[text_idx][item.item_id] = max(
                        match, best_matches[text_idx].get(item.item_id, match)
                    )
        return [
            [(item_id, *match[1:]) for item_id, match in matches.items()]
            for matches in best_matches
        ]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add `leaks`, an array of (`item_id`, `bm25`, `question_overlap`, `answer_overlap`) sorted by `item_id`.

    Items are rows of (item_id, question, answer). If the question or answer is null or has no words, the
    last third of the other is used as the answer. Items with fewer than `rule.run_words` words are too short
    to match reliably and are never reported. Items with the same id, including null, are reported as one.

    Documents are not shuffled. The benchmark is split into shards of up to roughly `index_bytes` of items,
    and each shard's index is broadcast to the workers. Each shard takes one pass over the documents.

    Null or empty text has no leaks, and long text is searched in full. Null ids and duplicate rows are
    searched normally, and an existing `leaks` column is replaced.
    """
    text_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 8)).first()[0]
        or 0
    )
    n_shards = math.ceil(total_bytes / index_bytes)
    docs = docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard
        ).toArrow()
        finder = WorkerLocal(docs.sparkSession, LeakFinder(shard_items, rule))
        shard_result = apply_text_udf(
            F.col("text"),
            f"leaks {_LEAKS_SCHEMA}",
            lambda texts, finder=finder: [finder.value.leaks(texts)],
        )
        # Without the checkpoint, Spark would run all passes in one task and hold every index in memory at once.
        input_docs = checkpoint(docs) if shard else docs
        docs = input_docs.withColumn(
            "leaks", F.sort_array(F.concat("leaks", shard_result["leaks"]))
        )
    return docs
