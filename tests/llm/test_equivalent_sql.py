import duckdb
import pytest

from tests.helpers import assert_same_rows
from tourledger.llm import equivalent_sql, queries

SQL_BY_QUERY = {
    queries.common_lines: equivalent_sql.COMMON_LINES_SQL,
    queries.near_copy_groups: equivalent_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_equivalent_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist(),
        )
