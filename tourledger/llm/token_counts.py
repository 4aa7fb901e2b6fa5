"""Count the tokens a unigram tokenizer produces for each text, without materializing them.

Each text is split into pre-tokens, each a word with its leading spaces. Distinct pre-tokens are inserted
into a trie in which every node stores the Viterbi forward score of its prefix: the cost of its best
segmentation. Words with a common prefix share those scores, and a word's terminal node holds its token count.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tourledger.llm.columns import with_struct_fields
from tourledger.llm.tasks import BoundedCache, WorkerLocal, as_objects, apply_text_udf

_PRE_TOKEN = re.compile(r" *+[^ ]+| +")
_SPACE_MARK = "▁"

# A score packs the cost (in millionths of a nat) and the token count into one integer, with this many low bits
# for the count. This keeps sums exact and breaks ties in favor of the segmentation with fewer tokens.
_COUNT_BITS = 32
_COSTS_PER_NAT = 1_000_000

# An out-of-vocabulary character costs this many nats more than the rarest piece and uses one token per byte.
_FALLBACK_PENALTY = 10.0

_TERMINAL_CACHE_SIZE = 170_000

# An edge key packs a node id and a code point. The stride exceeds every code point and is odd to spread the hashes.
_EDGE_STRIDE = 0x13C6EF


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log-probabilities from a SentencePiece model file on the driver.

    Unigram models store log-probabilities directly. BPE models only rank their pieces with integer
    scores, so their probabilities are derived from the ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def _cost(log_probability: float) -> int:
    return round(-log_probability * _COSTS_PER_NAT) << _COUNT_BITS


class PrefixTrie:
    """Caches the forward score of every pre-token prefix seen. The trie resets when it reaches `max_nodes` nodes."""

    def __init__(self, pieces: dict[str, float], max_nodes: int = 600_000):
        # Index every suffix of every piece so that the search for pieces ending at a node can stop early.
        self._endings: dict[str, int] = {
            piece[start:]: 0 for piece in pieces for start in range(len(piece))
        }
        self._endings |= {piece: _cost(score) + 1 for piece, score in pieces.items()}
        self._fallback = _cost(min(pieces.values(), default=0) - _FALLBACK_PENALTY)
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._forward = [0]
        self._terminals = BoundedCache(self._insert, _TERMINAL_CACHE_SIZE)

    def __len__(self) -> int:
        """Return the number of scored prefixes."""
        return len(self._children)

    def _best_ending(self, word: str, prefix_scores: list[int]) -> int:
        """Compute the forward score of a word's next prefix from the scores of all shorter prefixes."""
        end = len(prefix_scores)
        suffix_scores = self._endings
        last_char = word[end - 1]
        best = prefix_scores[-1] + (
            suffix_scores.get(last_char) or self._fallback + len(last_char.encode())
        )
        for start in range(end - 2, -1, -1):
            piece_score = suffix_scores.get(word[start:end])
            if piece_score is None:
                break
            if piece_score and prefix_scores[start] + piece_score < best:
                best = prefix_scores[start] + piece_score
        return best

    def _insert(self, word: str) -> int:
        """Insert a pre-token and return its terminal node's score. Scores are only computed for new nodes."""
        if len(self._children) >= self._max_nodes:
            self._children, self._forward = {}, [0]
        children = self._children
        forward = self._forward
        node = 0
        prefix_scores = [0]
        for code_point in map(ord, word):
            edge = node * _EDGE_STRIDE + code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(forward)
                forward.append(self._best_ending(word, prefix_scores))
            prefix_scores.append(forward[node])
        return prefix_scores[-1]

    def measure(self, text: str) -> tuple[int, int, float]:
        """Return a text's pre-token count, and the token count and log-probability of its best segmentation."""
        pretokens = (
            _PRE_TOKEN.findall(" " + text.replace(_SPACE_MARK, " ")) if text else []
        )
        cost, n_tokens = divmod(
            sum(map(self._terminals.__getitem__, pretokens)), 1 << _COUNT_BITS
        )
        return len(pretokens), n_tokens, -cost / _COSTS_PER_NAT


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_probability` to every row, without a shuffle.

    As in SentencePiece, a space is prepended to the text and unknown characters fall back to one token
    per byte. Null or empty text gets zeros, and long text is not truncated. Ties between equally likely
    segmentations go to the one with the fewest tokens. Rows with null ids and duplicate rows are processed
    normally. Existing output columns are overwritten.
    """
    trie = WorkerLocal(docs.sparkSession, PrefixTrie(pieces))

    def count_batch(texts: pa.Array) -> list:
        return list(zip(*map(trie.value.measure, as_objects(texts))))

    schema = "n_pretokens long, n_tokens long, log_probability double"
    return with_struct_fields(docs, apply_text_udf(F.col("text"), schema, count_batch))
