import os
import random
import sys
import time
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_rows, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df
from tourledger.llm import bpe, queries
from tourledger.llm.splitting import SPLIT_PATTERN


def _build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _encoded(codec: bpe.BytePairCodec, texts: list[str]) -> list[list[int]]:
    return codec.encode(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def codec():
    return queries.load_standard_codec()


@pytest.fixture(scope="module")
def library():
    return _build_tiktoken_encoding(
        bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    )


@settings(max_examples=300, deadline=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aelnst' \n\t\x1c\x85 é字0.")
)
def test_token_ids_match_tiktoken(codec, library, text):
    assert _encoded(codec, [text]) == [library.encode_ordinary(text)]


def test_pretokenization_matches_tiktoken_for_all_code_points(codec, library):
    # An apostrophe starts a contraction after a letter or number, but is grouped with any other preceding symbol.
    probes = (
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts = ["".join(batch) for batch in batched(probes, 1000)]
    assert [
        text
        for text in texts
        if _encoded(codec, [text]) != [library.encode_ordinary(text)]
    ] == []


@pytest.mark.parametrize("seed", range(40))
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    random_tokens = dict.fromkeys(
        "".join(rng.choices("abc"[: 2 + seed % 2], k=rng.randint(2, 5)))
        for _ in range(60)
    )
    tokens = sorted(random_tokens, key=len) if seed % 4 < 2 else random_tokens
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    texts = ["".join(rng.choices("aaabbc", k=rng.randint(1, 30))) for _ in range(300)]
    assert _encoded(bpe.BytePairCodec(ranks), texts) == list(
        map(_build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_long_pretoken_encodes_in_linear_time(codec, library):
    letters = "".join(random.Random(0).choices("aeinst", k=300_000))
    start_time = time.process_time()
    ids = codec.encode(pa.array([letters, "a" * 300_000]))
    assert time.process_time() - start_time < 10
    assert codec.decode(ids).to_pylist() == [letters.encode(), b"a" * 300_000]
    assert _encoded(codec, [letters[:5000]]) == [
        library.encode_ordinary(letters[:5000])
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})


def test_encode_decode_round_trip(spark, codec):
    rows = collect_rows(
        bpe.decode(
            bpe.encode(
                create_documents_df(spark, [*EDGE_CASE_ROWS, (10, "<|endoftext|>")]),
                codec,
            ),
            codec,
        )
    )
    assert [row["decoded"] for row in rows] == [
        (row["text"] or "").encode() for row in rows
    ]


def test_unknown_ids_decode_to_null(spark, codec, library):
    id_lists = [None, [], [72, None], [72, 10**6], [-1], [72]]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        codec,
    )
    assert [row["decoded"] for row in collect_rows(decoded_df)] == [
        None,
        b"",
        None,
        None,
        None,
        library.decode_bytes([72]),
    ]


def test_round_trip_query_matches_tiktoken_in_single_pass(
    spark, sample_dir, sample_docs, library
):
    def build_expected_row(doc_id: int, text: str) -> dict:
        ids = library.encode_ordinary(text)
        digests = {
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(text),
        }
        return {"doc_id": doc_id, "n_tokens": len(ids), **digests}

    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, [build_expected_row(*row) for row in sample_docs])
