"""Vectorized tokenization and shingling for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tourledger.llm.tasks import as_objects, offsets

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par sur au pas avec il ne
    de la que el en y los se del las un por con no una su para es al lo como
    """.split())

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, dictionary-encoded as `codes` into `vocabulary`. Text i starts at `bounds[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word boolean or integer values for each text."""
        return np.diff(offsets(word_values)[self.bounds])

    def run_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word n-gram starting at each word, truncated at the end of its text."""
        vocab_bytes = as_objects(self.vocabulary.cast(pa.large_binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        remaining, ngrams = self.room, hashes
        for shift in range(1, width):
            ngrams = (ngrams ^ (ngrams >> 32)) * GOLDEN_GAMMA + np.roll(
                hashes, -shift
            ) * (remaining > shift)
        return ngrams

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and the per-text offsets.

        A non-empty text with fewer than `width` words produces a single shingle.
        """
        sizes = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        shingles = self.run_hashes(width)[
            self.room >= np.repeat(np.minimum(self.counts, width), self.counts)
        ]
        bounds = offsets(sizes)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[bounds[:-1][sizes > 0]] = True
        return shingles[is_first_occurrence], offsets(is_first_occurrence)[bounds]
