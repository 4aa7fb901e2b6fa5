"""All insults in this module are synthetic test data."""

import time
from functools import cache
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.texts import create_documents_df, replace_random_words, generate_prose
from tourledger.llm import queries
from tourledger.llm.fuzzy import FuzzyLexicon, allowed_edits
from tourledger.llm.lexicon_learning import learn_lexicon
from tourledger.llm.toxicity import Lexicon, ToxicityScorer


@cache
def _edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    suffix_pairs = [(one[1:], other), (one, other[1:])]
    if len(one) > 1 and one[1::-1] == other[:2]:
        suffix_pairs.append((one[2:], other[2:]))
    return min(
        _edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
        *(_edit_distance(*pair) + 1 for pair in suffix_pairs),
    )


@settings(max_examples=200, deadline=None)
@given(
    terms=st.sets(st.text("ab", min_size=1, max_size=11)),
    words=st.lists(st.text("abc", max_size=12)),
)
def test_automaton_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "c" for term in terms)]:
        expected = [
            (distance, term)
            for term in terms
            if (distance := _edit_distance(word, term)) <= allowed_edits(term)
        ]
        assert list(lexicon.matches(word)) == sorted(expected)


@pytest.mark.parametrize(
    ("text", "abusive"),
    [
        ("What an IDIOT***", True),
        ("you idi0t", True),
        ("such a stuuuupid plan", True),
        ("you are a morron", True),
        ("st*pid imbecil", True),
        ("you idoit", True),
        ("what an _idiot_", True),
        ("what an I.D.I.O.T.", True),
        ("what an ｉｄｉｏｔ", True),
        ("what an id\N{ZERO WIDTH SPACE}i\N{SOFT HYPHEN}ot", True),
        ("what a m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n", True),
        ("He said nothing.\nYou idiot!", True),
        ("Mark my words. You are scum", True),
        ('The net is 36" high, you idiot, not 40" high', True),
        ("The umpire wrote that he had been called an idiot.", False),
        ('She was fined for shouting "you stupid idiot" at the umpire.', False),
        (
            'They said "hello". Much later came the one and only "idiot", you idiot',
            True,
        ),
        ("He loses the match, and she loses it too", False),
        ("A fine rally", False),
    ],
)
def test_obfuscated_abuse_scores_high_and_quoted_abuse_scores_low(text, abusive):
    assert (
        ToxicityScorer(Lexicon.of()).score(text)[0] >= queries.SCORE_THRESHOLD
    ) == abusive


@pytest.mark.parametrize("filler", ["!", "a.", "a*", " '", '"', " ", "\n "])
def test_long_punctuation_and_whitespace_runs_take_linear_time(filler):
    start_time = time.process_time()
    assert (
        ToxicityScorer(Lexicon.of()).score(f"idiot {filler * 200_000}aa").n_matches == 1
    )
    assert time.process_time() - start_time < 5


def test_learns_terms_without_counting_near_duplicates_as_independent_evidence(spark):
    toxic = [f"{generate_prose(seed, 40)} grumbler" for seed in range(12)]
    toxic += [
        replace_random_words(f"{generate_prose(99, 150)} bystander", seed, 1)
        + " grumbler"
        for seed in range(30)
    ]
    clean = [f"{generate_prose(seed, 40)} grumbles loser" for seed in range(100, 200)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (None, 1),
        (0, 0),
        (50, None),
    ]
    docs = create_documents_df(spark, list(enumerate(toxic + clean)))

    lexicon = learn_lexicon(
        docs,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        seeds=["idiot", "loser"],
    )

    assert set(lexicon.odds) == {"grumbler", "idiot"} and lexicon.harmless == {
        "grumbles"
    }
    scorer = ToxicityScorer(lexicon)
    assert scorer.score("you grumbles")[0] == 0 and scorer.score("you grumblr")[0] > 0.5


def test_precision_and_recall_are_high_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_rows(scored_df.filter("held_out"))
    assert 0.2 < len(rows) / scored_df.count() < 0.3
    assert mean(row["toxic"] for row in rows if row["predicted"]) > 0.9
    assert mean(row["predicted"] for row in rows if row["toxic"]) > 0.9
    # Some low-quality documents are labelled toxic even though they no longer contain an abusive word.
    assert (
        mean(row["predicted"] for row in rows if row["toxic"] and row["quality"]) > 0.98
    )
