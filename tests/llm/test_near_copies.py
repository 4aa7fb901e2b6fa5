import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_column,
    create_documents_df,
    replace_random_words,
    generate_prose,
)
from tourledger.llm import near_copies
from tourledger.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tourledger.llm.sketches import parity_bits, compute_similarity_sketches


def _make_overlapping_sets(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    elements = np.hstack(
        [hashes[:, : n_shared + n_unique], hashes[:, n_unique:]]
    ).ravel()
    return elements, np.arange(2 * n_pairs + 1) * (n_shared + n_unique)


@pytest.mark.parametrize(("shared", "own"), [(1, 0), (1, 1), (8, 1), (800, 100)])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(shared, own):
    sketches = compute_similarity_sketches(
        *_make_overlapping_sets(300, shared, own), size=128
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    similarity = shared / (shared + 2 * own)
    assert sketches.max() < 2**64 - 1
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() <= 1.2 * similarity * (1 - similarity) / 128


def test_parity_hamming_distance_is_lower_bound_on_symmetric_difference():
    parity = parity_bits(*_make_overlapping_sets(200, 100, 15)).view(np.uint64)
    distances = np.bitwise_count(parity[::2] ^ parity[1::2]).sum(axis=1)
    assert distances.max() == 30 and distances.mean() > 28


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, as_on_a_cluster
):
    template = generate_prose(10, 150)
    passage = generate_prose(11, 80)
    chain_words = generate_prose(12, 400).split()
    texts = [
        *(replace_random_words(template, seed, 1 + seed % 4) for seed in range(150)),
        *(
            f"{passage} {generate_prose(seed // 2, 3 + seed % 25)}"
            for seed in range(100, 250)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *["Two words", "two\tWORDS", "words two", "É", "é"],
    ]
    rows = (
        [(1000 - i, text) for i, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, generate_prose(1, 120))]
    )
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows), SimilarityConfig(85)),
        find_near_duplicate_groups(rows, 85),
    )


def test_finds_pairs_missed_by_bucket_representatives(spark):
    passage = generate_prose(0, 300)
    rows = [
        (i, f"{passage} {generate_prose(i // 2 + 1, 40 + i % 2)}") for i in range(40)
    ]
    coarse_bucket_config = SimilarityConfig(90, band_bins=1, miss_rate=1e-3)
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows), coarse_bucket_config),
        find_near_duplicate_groups(rows, 90),
    )


def test_templated_pages_generate_no_candidate_pairs(spark, monkeypatch):
    template = generate_prose(0, 150)
    original_fn = near_copies._seekers
    candidate_counts = []

    def record_candidate_count(*args):
        candidate_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(near_copies, "_seekers", record_candidate_count)
    rows = [
        (i, " ".join([template, *(f"field{i}x{j}" for j in range(18 + i % 4))]))
        for i in range(300)
    ]
    assert all(
        collect_column(
            group_near_duplicates(
                create_documents_df(spark, rows), SimilarityConfig(85)
            ),
            "kept",
        )
    ) and candidate_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))]
    assert collect_column(
        group_near_duplicates(create_documents_df(spark, rows), SimilarityConfig(85)),
        "component_id",
    ) == [1, 1, 3]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    extra_columns = {
        name: F.lit("mine")
        for name in ("row_key", "first", "node", "_work0", "_work1", "kept")
    }
    duplicates = [
        (5, replace_random_words(generate_prose(1, 120), 0, 1)),
        (None, generate_prose(2, 90)),
    ]
    result = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS + duplicates).withColumns(
            extra_columns
        )
    )
    assert_same_rows(
        result,
        create_documents_df(spark, list(set(EDGE_CASE_ROWS))).withColumns(
            extra_columns
        ),
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_near_duplicates(create_documents_df(spark, []))) == []
