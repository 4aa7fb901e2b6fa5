"""NumPy suffix array and LCP array construction for a single shard of bytes."""

import numpy as np

# Prefix length for the initial sort. Each byte uses nine bits so that the end-of-text sentinel sorts first.
_INITIAL_DEPTH = 7

_POSITIONS_PER_LANE = 32


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Suffixes that share their first `depth` bytes form a group, ranked by its first slot in the array. Each
    pass sorts a group by the ranks `depth` bytes ahead, which doubles the depth. Suffixes with a unique
    rank are skipped in later passes, so only repetitive text needs many passes.
    """
    size = len(text)
    symbols = np.append(
        np.frombuffer(text, np.uint8).astype(np.int64) + 1,
        np.zeros(_INITIAL_DEPTH, np.int64),
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while slots.size:
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        new_ranks = np.maximum.accumulate((slots + 1) * is_group_start)
        suffix_array[slots], ranks[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = new_ranks[tied] << 32 | ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array, with lengths capped at `limit` (Kasai et al., 2001).

    Each suffix is compared with its predecessor in `suffix_array`. In text order, the LCP drops by at most
    one from a suffix to the next, so comparison resumes at that offset. The text is split into lanes that
    are scanned together with vectorized operations, eight bytes per comparison.
    """
    size = len(text)
    words64 = np.ndarray(size + 1, "<u8", text + bytes(8), strides=(1,)).copy()
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    max_lengths = np.minimum(limit, size - np.maximum(predecessors, np.arange(size)))
    lengths = np.zeros(size, np.int64)
    for step in range(_POSITIONS_PER_LANE):
        positions = np.arange(step, size, _POSITIONS_PER_LANE)
        lcp = (
            np.maximum(lengths[positions - 1] - 1, 0)
            if step
            else np.zeros(positions.size, np.int64)
        )
        while positions.size:
            difference = (
                words64[positions + lcp] ^ words64[predecessors[positions] + lcp]
            )
            equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
            lengths[positions] = lcp = np.minimum(
                lcp + equal_bytes, max_lengths[positions]
            )
            active = np.flatnonzero((difference == 0) & (lcp < max_lengths[positions]))
            positions, lcp = positions[active], lcp[active]
    return lengths[suffix_array]


def window_classes(text: bytes, width: int) -> np.ndarray:
    """Return a class id per position. Two positions share an id if and only if their `width`-byte windows match."""
    suffix_array = build_suffix_array(text)
    classes = np.empty(len(text), np.int64)
    classes[suffix_array] = (
        np.cumsum(build_lcp_array(text, suffix_array, width) < width) - 1
    )
    return classes
