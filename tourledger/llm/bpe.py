"""Byte-level BPE encoding and decoding, using backtracking instead of replaying merges.

A token sequence is the BPE encoding if and only if each adjacent pair, re-encoded in isolation, yields
the same two tokens. The encoder therefore takes the longest token that is compatible with the previous
one and backtracks when there is none. Each prefix has a unique encoding, so no position is reached twice
and encoding takes linear time, even for a multi-megabyte "word".
"""

import base64
import math
from array import array
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import with_struct_fields
from tourledger.llm.splitting import Splitter
from tourledger.llm.tasks import BoundedCache, WorkerLocal, apply_text_udf, offsets

_PIECE_CACHE_SIZE = 170_000
_PAIR_CACHE_SIZE = 340_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the submitting machine. Each line has a base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """A BPE tokenizer. Tokens are stored as Latin-1, one character per byte, because the automaton matches strings."""

    def __init__(self, ranks: dict[bytes, int], splitter: Splitter = Splitter()):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._splitter = splitter
        self._size = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(map(tokens.get, range(self._size)), pa.binary())
        self._spelling = [
            tokens.get(rank, b"").decode("latin-1") for rank in range(self._size)
        ]
        self._ids = {
            token_text: rank
            for rank, token_text in enumerate(self._spelling)
            if token_text
        }
        self._halves: list[tuple[int, int] | None] = [None] * self._size
        self._shorter: list[int | None] = [None] * self._size
        self._out_of_order: set[int] = set()
        self._automaton = ahocorasick.Automaton()
        for token_text in sorted(self._ids, key=len):
            self._index(token_text)
        self._automaton.make_automaton()
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)
        self._encoded = BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def _merged(self, text: str, fewest: int = 1) -> list[int]:
        """Encode by repeatedly merging the lowest-ranked, leftmost pair. Only suitable for short text."""
        parts = list(text)
        while len(parts) > fewest:
            ranks = [
                self._ids.get(left + right, math.inf) for left, right in pairwise(parts)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return [self._ids[part] for part in parts]

    def _index(self, token_text: str) -> None:
        """Index a token unless it is unreachable by merges. All shorter tokens must be indexed first."""
        token = self._ids[token_text]
        parts = self._merged(token_text, fewest=2)
        if len(parts) > 2:
            return
        if len(parts) == 2:
            self._halves[token] = tuple(parts)
            prefixes = (
                token_text[:length] for length in range(len(token_text) - 1, 0, -1)
            )
            self._shorter[token] = self._ids[
                next(filter(self._automaton.exists, prefixes))
            ]
            if any(
                part in self._out_of_order or (self._halves[part] and part > token)
                for part in parts
            ):
                self._out_of_order.add(token)
        self._automaton.add_word(token_text, (len(token_text) - 1, token))

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether two adjacent tokens are compatible, meaning that no merge crosses their boundary.

        Merges are undone in reverse order. The pair at the boundary must never rank before the merges
        that consume its parts. This assumes that ranks reflect merge order, as they do in trained
        vocabularies; the few out-of-order tokens fall back to running the merges.
        """
        left, right = divmod(pair_key, self._size)
        token_texts, merges = self._spelling, self._halves
        if left in self._out_of_order or right in self._out_of_order:
            return self._merged(token_texts[left] + token_texts[right]) == [left, right]
        left_merge_rank = right_merge_rank = math.inf
        while True:
            boundary_rank = self._ids.get(
                token_texts[left] + token_texts[right], math.inf
            )
            if boundary_rank < left_merge_rank and boundary_rank <= right_merge_rank:
                return False
            if merges[right] and (right >= left or not merges[left]):
                right_merge_rank, right = right, merges[right][0]
            elif merges[left]:
                left_merge_rank, left = left, merges[left][1]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece as packed 32-bit token ids. A piece that is in the vocabulary always maps to that token."""
        text = piece.encode().decode("latin-1")
        if text in self._ids:
            return array("i", [self._ids[text]]).tobytes()
        token_texts = self._spelling
        longest_prefix = self._shorter
        compatible = self._compatible
        vocab_size = self._size
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            end - end_offset: token
            for end, (end_offset, token) in self._automaton.iter(text)
        }
        tokens, position, token = [], 0, longest_match.get(0)
        while token is not None:
            if not tokens or compatible[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                position += len(token_texts[token])
                token = longest_match.get(position)
            else:
                while longest_prefix[token] is None:
                    token = tokens.pop()
                    position -= len(token_texts[token])
                token = longest_prefix[token]
        return array("i", tokens).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        packed = [
            b"".join(map(self._encoded.__getitem__, pieces))
            for pieces in self._splitter.split(texts)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            offsets([len(text_ids) // ids.itemsize for text_ids in packed]), ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= self._size)))
        list_offsets = offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, tokens, mask=token_ids.is_null()),
            b"",
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row, without a shuffle.

    Null or empty text yields no tokens, and long text is not truncated. Document ids are not used, so
    null ids and duplicate rows are encoded normally. Existing columns with these names are replaced.
    """
    worker_codec = WorkerLocal(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> tuple:
        token_ids = worker_codec.value.encode(texts)
        return token_ids, token_ids.value_lengths()

    return with_struct_fields(
        docs,
        apply_text_udf(
            F.col("text"), "token_ids array<int>, n_tokens long", encode_batch
        ),
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which may contain partial UTF-8 characters.

    The result is null if the list is null or contains a null or unknown id, and empty for an empty list.
    """
    worker_codec = WorkerLocal(df.sparkSession, codec)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return worker_codec.value.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the `encode` and `decode` columns using one Python worker instead of two, to audit a vocabulary."""
    worker_codec = WorkerLocal(docs.sparkSession, codec)

    def round_trip_batch(texts: pa.Array) -> tuple:
        token_ids = worker_codec.value.encode(texts)
        return (
            token_ids,
            token_ids.value_lengths(),
            worker_codec.value.decode(token_ids),
        )

    schema = "token_ids array<int>, n_tokens long, decoded binary"
    return with_struct_fields(
        docs, apply_text_udf(F.col("text"), schema, round_trip_batch)
    )
