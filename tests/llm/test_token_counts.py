import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import collect_column
from tourledger.llm import queries
from tourledger.llm.token_counts import PrefixTrie, read_pieces


def _find_min_cost_segmentation(
    text: str, costs: dict[str, int], fallback_cost: int
) -> tuple[int, int]:
    """Return the minimum (cost, token count) for the full text, without pre-tokenization or a trie."""
    text, best = text and " " + text, [(0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 20, 0), end) if text[start:end] in costs
        ]
        candidates = [
            (best[start][0] + costs[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        best.append(
            min(
                [
                    *candidates,
                    (
                        best[-1][0] + fallback_cost,
                        best[-1][1] + len(text[end - 1].encode()),
                    ),
                ]
            )
        )
    return best[-1]


def _compute_piece_costs(pieces: dict[str, float]) -> tuple[dict[str, int], int]:
    costs = {piece: round(-score * 1e6) for piece, score in pieces.items()}
    return costs, round((10 - min(pieces.values(), default=0)) * 1e6)


@settings(max_examples=200, deadline=None)
@given(
    pieces=st.dictionaries(
        st.from_regex(r" ?[abé]{1,3}| {1,3}", fullmatch=True),
        st.integers(-4, -1).map(float),
    ),
    texts=st.lists(st.text("ab é\n字", max_size=25), max_size=6),
    max_nodes=st.sampled_from([3, 1000]),
)
def test_token_counts_match_most_likely_segmentation(pieces, texts, max_nodes):
    trie = PrefixTrie(pieces, max_nodes)
    for text in texts:
        cost, n_tokens = _find_min_cost_segmentation(
            text, *_compute_piece_costs(pieces)
        )
        assert trie.measure(text)[1:] == (n_tokens, -cost / 1e6)


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({" play": -1.0, "er": -2.0, "s": -2.0})
    assert trie.measure("player players play plays player")[:2] == (5, 10)
    assert len(trie) == len(" players") + len("s")


def test_query_matches_full_text_segmentation_and_approximates_sentencepiece(
    spark, sample_dir, sample_docs
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)
    pieces = read_pieces(path)
    texts = [text for _, text in sorted(sample_docs)]
    costs = _compute_piece_costs(pieces)
    counts = collect_column(queries.unigram_token_counts(spark, sample_dir), "n_tokens")

    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert counts == [_find_min_cost_segmentation(text, *costs)[1] for text in texts]
    assert sum(counts) == pytest.approx(
        sum(map(len, SentencePieceProcessor(model_file=path).encode(texts))), rel=0.05
    )
