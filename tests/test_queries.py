"""Test every built-in query against its equivalent SQL or a brute-force implementation, on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import ALL_TABLES, assert_same_rows, run_sql
from tourledger.plans.catalog import discover_queries
from tourledger.plans.equivalent_sql import load_equivalent_sql

QUERIES = discover_queries()
SQL = load_equivalent_sql()

# These have no exact expected result, so they are only smoke-tested here. Their accuracy is tested separately.
APPROXIMATE_QUERIES = {
    "approx_distinct_players",
    "approx_points_quantiles",
    "approx_popular_players",
    "similar_careers",
    "career_shape_clusters",
    "forecast_peak_points",
    "predict_title_winners",
    "recommend_comparisons",
    "store_file_inventory",
}


@pytest.fixture(scope="module")
def landings(folders, tmp_path_factory) -> dict[str, str]:
    """Create a landing directory per dataset, splitting each table into three files to get several micro-batches."""
    landing_dirs = {name: tmp_path_factory.mktemp("landing") for name in folders}
    for (name, landing_dir), table in product(landing_dirs.items(), ALL_TABLES):
        arrow_table = pq.read_table(table.path_in(folders[name]))
        (landing_dir / table.file_name).mkdir()
        for batch in range(3 if arrow_table.num_rows else 1):
            pq.write_table(
                arrow_table[batch::3],
                landing_dir / table.file_name / f"{batch}.parquet",
            )
    return {name: str(landing_dir) for name, landing_dir in landing_dirs.items()}


@pytest.fixture(scope="module")
def results(request, spark, folders, landings):
    """Run the selected cases concurrently, since a single query on tables this small leaves Spark mostly idle."""
    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_query_gives_the_expected_rows"
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]

    def run_query(name: str, tables: str):
        options = (
            {"landing_dir": landings[tables]} if name.startswith("stream_") else {}
        )
        return QUERIES[name](spark, folders[tables], **options).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_expected_rows(results, folders, name, tables):
    actual = results[name, tables].result()
    if name in SQL:
        expected = run_sql(folders[tables], SQL[name])
        assert actual.column_names == expected.column_names
        assert_same_rows(actual.to_pylist(), expected.to_pylist())
    elif name not in APPROXIMATE_QUERIES:
        assert_same_rows(
            actual.to_pylist(), getattr(brute_force, name)(folders[tables])
        )
    assert (
        actual.num_rows or tables != "odd"
    ), "the odd tables must give every query something to do"


def test_every_sql_file_has_matching_query():
    assert set(SQL) <= set(QUERIES)


def test_every_query_is_documented():
    documentation = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in documentation] == []
