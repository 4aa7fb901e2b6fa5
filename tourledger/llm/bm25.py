"""An inverted index that finds all items whose BM25 score for a query reaches their threshold."""

import math
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import attrgetter

import numpy as np

from tourledger.llm.tasks import offsets

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1 = 1.2
_B = 0.75

# Impacts are normalized by their item's threshold, so the cutoff is 1 minus a floating-point tolerance.
THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9

_PRESENCE_BITS = 22


def compute_term_weights(items: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the BM25 weight of each term in each item, split evenly across the term's occurrences in that item."""
    lengths = np.array([len(terms) for terms in items])
    item_ids = np.repeat(np.arange(len(items)), lengths)
    term_ids = np.unique(np.concatenate(items), return_inverse=True)[1]
    postings, posting_ids, tf = np.unique(
        term_ids * len(items) + item_ids, return_inverse=True, return_counts=True
    )
    doc_freq = np.bincount(postings // len(items))[term_ids]
    idf = np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * (_K1 + 1)
        / (tf[posting_ids] + _K1 * (1 - _B + _B * lengths[item_ids] / lengths.mean()))
    )
    return np.split(weights, offsets(lengths)[1:-1])


class _PostingsCursor:
    """A cursor over one term's postings list, which is sorted by item id."""

    __slots__ = ("at", "block", "ceiling", "index", "item", "stop", "stop_block")

    def __init__(self, index: "InvertedIndex", term_id: int):
        self.index = index
        self.ceiling = index.ceilings[term_id]
        self.at, self.stop = index.first_posting[term_id : term_id + 2]
        self.block, self.stop_block = index.first_block[term_id : term_id + 2]
        self.item = index.items[self.at]

    def block_bound(self, item_id: int) -> tuple[float, float]:
        """Advance to the block that could hold `item_id` and return its max impact and last item. Reads no postings."""
        self.block = bisect_left(
            self.index.block_ends, item_id, self.block, self.stop_block
        )
        if self.block == self.stop_block:
            return 0.0, math.inf
        return self.index.block_ceilings[self.block], self.index.block_ends[self.block]

    def seek(self, item_id: float) -> None:
        """Advance to the first posting at or after `item_id`. Sets `self.item` to None when the list is exhausted."""
        self.at = bisect_left(self.index.items, item_id, self.at, self.stop)
        self.item = self.index.items[self.at] if self.at < self.stop else None


class InvertedIndex:
    """An index of items, each with 64-bit terms, weights from `compute_term_weights` and a positive threshold."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        thresholds: Sequence[float],
        block_size: int = 8,
    ):
        self.thresholds = np.array(thresholds)
        item_ids = np.repeat(np.arange(len(items)), [len(terms) for terms in items])
        self._terms, term_ids = np.unique(np.concatenate(items), return_inverse=True)
        self._present = np.zeros(1 << _PRESENCE_BITS, bool)
        self._present[self._terms >> 64 - _PRESENCE_BITS] = True
        postings, posting_ids = np.unique(
            term_ids * len(items) + item_ids, return_inverse=True
        )
        impacts = np.bincount(
            posting_ids, np.concatenate(weights) / self.thresholds[item_ids]
        )
        posting_terms, posting_items = np.divmod(postings, len(items))
        first_posting = offsets(np.bincount(posting_terms))
        block_starts = np.flatnonzero(
            (np.arange(len(postings)) - first_posting[posting_terms]) % block_size == 0
        )
        # Cursors read scalars, which is much faster from built-in arrays than from NumPy arrays.
        self.items = array("q", posting_items)
        self.impacts = array("d", impacts)
        self.first_posting = array("q", first_posting)
        self.ceilings = array("d", np.maximum.reduceat(impacts, first_posting[:-1]))
        self.first_block = array("q", np.searchsorted(block_starts, first_posting))
        self.block_ends = array(
            "q", posting_items[np.append(block_starts[1:], len(postings)) - 1]
        )
        self.block_ceilings = array("d", np.maximum.reduceat(impacts, block_starts))

    def known_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the terms that are in the index."""
        positions = np.flatnonzero(
            self._present[(terms >> 64 - _PRESENCE_BITS).view(np.int64)]
        )
        term_ids = np.searchsorted(self._terms, terms[positions]) % len(self._terms)
        is_known = self._terms[term_ids] == terms[positions]
        return positions[is_known], term_ids[is_known]

    def search(self, term_ids: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Yield every (item id, score) that meets the item's threshold, using block-max WAND on distinct term ids.

        The pivot is the first item at which the terms' max impacts could sum to the threshold. If the
        max impacts of the blocks around it fall short, the cursors skip to the end of one of those blocks
        (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
        """
        cursors = [_PostingsCursor(self, term_id) for term_id in term_ids]
        while cursors := sorted(
            (cursor for cursor in cursors if cursor.item is not None),
            key=attrgetter("item"),
        ):
            pivot_idx = bisect_left(
                list(accumulate(cursor.ceiling for cursor in cursors)),
                THRESHOLD_TOLERANCE_FACTOR,
            )
            if pivot_idx == len(cursors):
                return
            target = pivot = cursors[pivot_idx].item
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_max_impacts, block_ends = zip(
                *(cursor.block_bound(pivot) for cursor in leading)
            )
            if sum(block_max_impacts) < THRESHOLD_TOLERANCE_FACTOR:
                target = min(
                    [
                        min(block_ends) + 1,
                        *(cursor.item for cursor in cursors[len(leading) :]),
                    ]
                )
            elif leading[0].item == pivot:
                normalized_score = sum(self.impacts[cursor.at] for cursor in leading)
                target = pivot + 1
                if normalized_score >= THRESHOLD_TOLERANCE_FACTOR:
                    yield pivot, float(normalized_score * self.thresholds[pivot])
            for cursor in leading:
                cursor.seek(target)

    def search_many(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, item id, score) for every match, given parallel arrays of query ids and term ids.

        A vectorized prefilter drops queries that have no pivot, which eliminates most of them.
        """
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * len(self._terms) + term_ids), len(self._terms)
        )
        has_pivot = (
            np.bincount(query_ids, np.frombuffer(self.ceilings)[term_ids])
            >= THRESHOLD_TOLERANCE_FACTOR
        )[query_ids]
        query_ids = query_ids[has_pivot]
        term_ids = term_ids[has_pivot].tolist()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(query_ids, prepend=-1)).tolist(), len(term_ids)]
        ):
            for item_id, score in self.search(term_ids[start:stop]):
                yield int(query_ids[start]), item_id, score
