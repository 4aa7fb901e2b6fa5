import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_rows, get_physical_plan
from tests.llm.texts import (
    collect_column,
    create_documents_df,
    replace_random_words,
    generate_prose,
)
from tourledger.llm import queries
from tourledger.llm.bm25 import InvertedIndex, compute_term_weights
from tourledger.llm.decontamination import LeakFinder, LeakRule, find_leaks

ITEM_COLUMNS = "item_id long, question string, answer string"


def _bm25(items: list[list[int]], query: set[int]) -> list[float]:
    doc_freqs = Counter(term for item in items for term in set(item))
    mean_length = np.mean(list(map(len, items)))

    def score_term(item: list[int], term: int) -> float:
        idf = math.log(
            1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * item.count(term)
            * 2.2
            / (item.count(term) + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
        )

    return [sum(score_term(item, term) for term in query) for item in items]


@pytest.mark.parametrize("block", [1, 3, 64])
def test_search_returns_exactly_the_items_meeting_their_thresholds(block):
    rng = random.Random(block)
    vocabulary = [rng.getrandbits(64) for _ in range(40)]
    zipf_weights = [1 / rank for rank in range(1, 41)]
    items = [
        rng.choices(vocabulary[:35], zipf_weights[:35], k=rng.randint(1, 15))
        for _ in range(120)
    ]
    thresholds = [rng.uniform(1, 7) for _ in items]
    item_arrays = [np.array(item, np.uint64) for item in items]
    index = InvertedIndex(
        item_arrays, compute_term_weights(item_arrays), thresholds, block
    )
    search_queries = [rng.choices(vocabulary, k=rng.randint(1, 14)) for _ in range(80)]

    positions, terms = index.known_terms(np.array(sum(search_queries, []), np.uint64))
    query_ids = np.repeat(
        np.arange(len(search_queries)), list(map(len, search_queries))
    )[positions]
    actual = {
        (query, item): score
        for query, item, score in index.search_many(query_ids, terms)
    }

    scores = dict(
        np.ndenumerate([_bm25(items, set(query)) for query in search_queries])
    )
    assert actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= thresholds[pair[1]]}
    )
    assert 100 < len(actual) < len(scores) / 2


def _is_contaminated(text: str, question: list[str], answer: list[str]) -> bool:
    words, padded = question + answer, f" {text} "

    def match_ngram(start: int, size: int) -> range:
        ngram = words[start : start + size]
        return range(
            start,
            start + size * (len(ngram) == size and f" {' '.join(ngram)} " in padded),
        )

    covered = {pos for start in range(len(words)) for pos in match_ngram(start, 5)}
    covered |= {
        *match_ngram(0, len(question)),
        *match_ngram(len(question), len(answer)),
    }
    question_hits = sum(pos < len(question) for pos in covered)
    both_overlap = (
        question_hits / len(question) >= 0.6
        and (len(covered) - question_hits) / len(answer) >= 0.6
    )
    return both_overlap or any(match_ngram(start, 13) for start in range(len(words)))


@pytest.mark.parametrize("term_words", [1, 2, 3])
def test_retrieval_finds_all_leaks(term_words):
    rng = random.Random(0)
    items = [
        re.findall(r"\w+", generate_prose(seed, rng.randint(5, 50)))
        for seed in range(40)
    ]
    qa_pairs = [
        (words[:split], words[split:])
        for words in items
        for split in [rng.randint(1, len(words) - 1)]
    ]
    passages = [
        replace_random_words(" ".join(items[seed % 40]), seed, seed % 5)
        for seed in range(200)
    ]
    texts = [
        f"{'filler ' * rng.randint(0, 200)}{passage}{' filler' * rng.randint(0, 70)}"
        for passage in passages
    ]
    questions, answers = (
        [" ".join(words) for words in column] for column in zip(*qa_pairs)
    )
    table = pa.table({"item_id": range(40), "question": questions, "answer": answers})

    actual = LeakFinder(table, LeakRule(term_words=term_words)).leaks(pa.array(texts))

    expected = [
        [
            item_id
            for item_id, pair in enumerate(qa_pairs)
            if _is_contaminated(text, *pair)
        ]
        for text in texts
    ]
    assert [sorted(leak[0] for leak in leaks) for leaks in actual] == expected
    assert 50 < sum(map(bool, expected)) < 200


@pytest.mark.parametrize("index_bytes", [100, 10**6])
def test_short_question_is_flagged_only_with_its_answer(spark, index_bytes):
    # The benchmark items are synthetic.
    question = "Which city hosts the oldest grass court event?"
    items = [(1, question, "London")] * 2 + [
        (None, generate_prose(0, 40), None),
        (3, None, None),
        (4, "a", "b"),
    ]
    texts = [
        f"{generate_prose(1, 500)} WHICH city hosts the oldest\ngrass-court event -- “London”! {generate_prose(2, 90)}",
        f"{question} Nobody knows. a b",
        " ".join(reversed(f"{question} London".split())),
        f"{generate_prose(3, 63)} {generate_prose(0, 13)}",
        f"{generate_prose(3, 63)} {generate_prose(0, 12)}",
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    leaks = collect_column(
        find_leaks(
            docs, spark.createDataFrame(items, ITEM_COLUMNS), index_bytes=index_bytes
        ),
        "leaks",
    )
    overlaps = [
        [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in doc_leaks
        ]
        for doc_leaks in leaks
    ]
    assert overlaps == [[(1, 1.0, 1.0)], [], [], [(None, 0.5, 0.0)], []]


@pytest.mark.parametrize("items", [[], [(1, "too short", None)]])
def test_finds_no_leaks_without_usable_items(spark, items):
    result = find_leaks(
        create_documents_df(spark, [(1, "too short")]),
        spark.createDataFrame(items, ITEM_COLUMNS),
    )
    assert collect_column(result, "leaks") == [[]]


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    result = queries.benchmark_leaks(spark, sample_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    flagged_ids = {row["doc_id"] for row in collect_rows(result) if row["contaminated"]}
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, text in sample_docs if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    ("question", "answer", "copy"),
    [
        (
            "Où se joua la finale",
            "à Orléans",
            "Ou\u0300 se joua la ﬁnale? A\u0300 Orle\u0301ans",
        ),
        (
            "Who won the longest final",
            "nobody did",
            "Who won the long\xadest fi\xadnal? No\xadbody did",
        ),
        (
            "谁赢得了去年的决赛？",
            "一位年轻选手",
            "据报道谁赢得了去年的决赛一位年轻选手获胜",
        ),
    ],
)
def test_detects_leaks_regardless_of_unicode_form_or_spacing(question, answer, copy):
    # The benchmark items are synthetic.
    finder = LeakFinder(
        pa.table({"item_id": [1], "question": [question], "answer": [answer]}),
        LeakRule(),
    )
    contaminated, clean = finder.leaks(
        pa.array(
            [
                f"{generate_prose(1, 50)} {copy}",
                f"{generate_prose(1, 50)} 去年的比赛有很多年轻观众",
            ]
        )
    )
    assert [(item_id, *overlaps) for item_id, _, *overlaps in contaminated] == [
        (1, 1.0, 1.0)
    ] and clean == []
