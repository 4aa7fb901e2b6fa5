import os.path
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.brute_force import sha256, remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_column,
    create_documents_df,
    replace_random_words,
    generate_prose,
)
from tourledger.llm import queries
from tourledger.llm.repeats import remove_repeats
from tourledger.llm.suffix_arrays import build_lcp_array, build_suffix_array

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff" * 9, b"abracadabra" * 3]), max_size=40
).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(text=st.binary() | REPETITIVE_BYTES, limit=st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    suffix_array = build_suffix_array(text)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("width", "shard_bytes", "part_bytes"),
    [(1, 50, 20), (7, 100_000, 60), (16, 300, 100_000)],
)
def test_random_text_matches_brute_force_for_any_shard_size(
    spark, as_on_a_cluster, width, shard_bytes, part_bytes
):
    rng = random.Random(width)
    alphabet = {1: [chr(code) for code in range(32, 600)], 7: "abcdé", 16: "ab"}[width]
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randint(0, 12 * width))))
        for i in range(60)
    ]
    result = remove_repeats(
        create_documents_df(spark, rows), width, shard_bytes, part_bytes
    )
    assert_same_rows(result.drop("text"), remove_repeated_spans(rows, width))


def test_frequent_passage_is_detected_across_shards(spark, as_on_a_cluster):
    passage = generate_prose(0, 150)
    rows = [
        (
            i,
            f"{generate_prose(i, 30)} {replace_random_words(passage, i, i % 3)} {generate_prose(-i, 30)}",
        )
        for i in range(10, 130)
    ] + EDGE_CASE_ROWS
    result = remove_repeats(
        create_documents_df(spark, rows), shard_bytes=4000, part_bytes=2000
    )
    assert_same_rows(result.drop("text"), remove_repeated_spans(rows, 400))


def test_min_bytes_is_exact_and_matches_do_not_cross_documents(spark):
    texts = [
        "0abcde1",
        "2abcde3",
        "4fghi5",
        "6fghi7",
        "jkl",
        "mn",
        "jklmn",
        "zzzzzz",
        "yyyyy",
    ]
    result = remove_repeats(
        create_documents_df(spark, list(enumerate(texts))), min_bytes=5
    )
    assert collect_column(result, "kept_bytes") == [
        b"01",
        b"23",
        b"4fghi5",
        b"6fghi7",
        b"jkl",
        b"mn",
        b"jklmn",
        b"",
        b"yyyyy",
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept_bytes"]),
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": sha256(row["kept_bytes"]),
        }
        for row in remove_repeated_spans(sample_docs, 400)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_passage_length_is_measured_in_bytes_not_words(spark):
    short, long = (
        " ".join(f"{prefix}{i:03}" for i in range(n_words))
        for prefix, n_words in (("a", 60), ("b", 81))
    )
    texts = [f"({short})", f"[{short}]", f"({long})", f"[{long}]"]
    result = remove_repeats(create_documents_df(spark, list(enumerate(texts))))
    assert (len(short), len(long)) == (299, 404)
    assert collect_column(result, "kept_bytes") == [
        texts[0].encode(),
        texts[1].encode(),
        b"()",
        b"[]",
    ]
