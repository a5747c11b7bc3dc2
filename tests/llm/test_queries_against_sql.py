import duckdb
import pytest

from moodwire.llm import queries, queries_sql
from tests.helpers import assert_same_table

QUERIES = [
    (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_duckdb_on_supplied_corpus(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{medium_dir}/{table_name}.parquet'"
            )
        assert_same_table(query(spark, medium_dir), conn.sql(sql).to_arrow_table())
