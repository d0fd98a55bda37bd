from collections import Counter

import duckdb
import pytest

from shiftbill import crosscheck
from shiftbill.llm import queries


@pytest.mark.parametrize("query", [queries.line_removals, queries.archived_pages])
def test_query_matches_reference_sql(spark, medium_dir, with_generated_code, query):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(crosscheck.build_statement(query.__name__))
    result = query(spark, medium_dir)
    assert result.columns == expected.columns
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())
