"""Sketches for sets of 64-bit hashes. Set i is stored in `elements[bounds[i]:bounds[i + 1]]`."""

import numpy as np

from tourledger.llm.words import GOLDEN_GAMMA, mix64

PARITY_WORDS = 16

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def compute_similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute `size` bins per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each pass hashes every element to a random bin and value, and a bin keeps the minimum value from
    the first pass that fills it. A set is complete once all its bins are filled, which takes one pass
    for large sets. After `size` passes, each further pass assigns all elements to a single bin, so no bin
    stays empty. The fraction of matching bins obeys Chernoff bounds, as with independent MinHashes
    (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
    """
    counts = np.diff(bounds)
    sketches = np.full((len(counts), size), _EMPTY)
    active_sets = np.flatnonzero(counts)
    bin_offsets = np.repeat(np.arange(len(counts)) * size, counts)
    for pass_no in range(2 * size):
        if not active_sets.size:
            break
        hashes = mix64(elements + pass_no * GOLDEN_GAMMA % 2**64)
        bins = (
            ((hashes >> 32) * size >> 32).view(np.int64)
            if pass_no < size
            else pass_no - size
        )
        values = hashes & (1 << _VALUE_BITS) - 1 | pass_no << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), bin_offsets + bins, values)
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, counts[active_sets])
            active_sets = active_sets[has_empty_bins]
            elements = elements[is_active]
            bin_offsets = bin_offsets[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH key for each band of adjacent bins, seeded with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + bins)
    return keys.view(np.int64)


def parity_bits(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a bitmap of `PARITY_WORDS` 64-bit words per set, in which each element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_sets = len(bounds) - 1
    n_bits = 64 * PARITY_WORDS
    indices = np.repeat(np.arange(n_sets) * n_bits, np.diff(bounds)) + (
        mix64(elements) % n_bits
    ).view(np.int64)
    return (
        np.packbits(np.bincount(indices, minlength=n_sets * n_bits) & 1)
        .view(np.int64)
        .reshape(n_sets, PARITY_WORDS)
    )
