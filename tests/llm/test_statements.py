import duckdb
import pytest

from faultsift.llm import queries, statements
from tests.helpers import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["urls", "benchmark"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("pages", "documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(query(spark, corpus)), expected)
