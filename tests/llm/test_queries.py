"""Compare the text queries with their reference SQL. The edge-case documents are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlog.llm import queries
from tests.helpers import make_arrow_table, assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_sample_rows

SQL_BY_QUERY = {
    queries.near_duplicates: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: queries.SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query):
    edge_case_rows = [
        (-1 - index, text) for index, (_, text) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text") + edge_case_rows
    table = make_arrow_table("doc_id long, text string", rows)
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", table).sql(SQL_BY_QUERY[query])
        )
    actual = query(spark, str(tmp_path)).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
