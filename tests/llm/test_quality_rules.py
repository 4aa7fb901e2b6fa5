import random

import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.brute_force import compute_text_stats
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_column,
    create_documents_df,
    generate_prose,
)
from tourledger.llm import queries
from tourledger.llm.quality_rules import Rule, apply_rules


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "a\n", "\n", "\r\n", " \t", "#|", "🎾 ", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ] + EDGE_CASE_ROWS
    result = apply_rules(create_documents_df(spark, rows)).select(
        "doc_id", *compute_text_stats("")
    )
    assert_same_rows(
        result,
        [{"doc_id": doc_id, **compute_text_stats(text)} for doc_id, text in rows],
    )


def test_each_rule_flags_only_its_target_violation(spark):
    clean_text = generate_prose(0, 100)
    cases = {
        "too_short": generate_prose(0, 9),
        "repeated_phrases": f"{clean_text} {generate_prose(0, 30)}",
        "word_length": " ".join(
            word * 6 if len(word) > 4 else word for word in clean_text.split()
        ),
        "symbols": clean_text + " ###" * 4,
        "capitals": clean_text.upper(),
        "stop_words": " ".join(f"item{i}" for i in range(60)),
        "repeated_lines": clean_text + "\nback" * 5,
        "short_lines": clean_text.replace(" ", "\n"),
    }
    result = apply_rules(
        create_documents_df(spark, list(enumerate([clean_text, *cases.values()])))
    )
    assert collect_column(result, "broken_rules") == [[], *([name] for name in cases)]


def test_custom_rules_have_inclusive_bounds(spark):
    docs = create_documents_df(spark, list(enumerate(["a", "ab", "abc", "abcd", ""])))
    rules = [Rule("length", "word_chars", per="n_words", low=2, high=3)]
    assert collect_column(apply_rules(docs, rules), "kept") == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert all(collect_column(apply_rules(docs, []), "kept"))
    with pytest.raises(ValueError, match="n_letters"):
        Rule("typo", "n_letters")


def test_query_runs_in_single_pass_without_udfs_or_shuffle(
    spark, sample_dir, sample_docs
):
    def build_expected_row(doc_id: int, text: str) -> dict:
        counts = compute_text_stats(text)
        failed = (
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        )
        return {"doc_id": doc_id, **counts, "base_failed": failed}

    result = queries.rule_verdicts(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Exchange", "Generate")
    )
    assert get_physical_plan(result).count("split(") == 1
    assert_same_rows(
        result.drop("kept", "broken_rules"),
        [build_expected_row(*row) for row in sample_docs],
    )
    assert result.filter("base_failed AND kept").isEmpty()
