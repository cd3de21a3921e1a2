"""Check that each query with equivalent SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from partkin.queries import discover_queries, get_equivalent_sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

# Accepted DuckDB types for each Spark type.
INTEGER_TYPES = {"INTEGER", "BIGINT", "HUGEINT"}
SQL_TYPES = {
    "string": {"VARCHAR"},
    "array<string>": {"VARCHAR[]"},
    "boolean": {"BOOLEAN"},
    "int": INTEGER_TYPES,
    "bigint": INTEGER_TYPES,
    "double": {"DOUBLE"},
    "date": {"DATE"},
    "timestamp": {"TIMESTAMP", "TIMESTAMP WITH TIME ZONE"},
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, data_dir, sample_dir, name):
    expected = connect_duckdb(data_dir).sql(get_equivalent_sql(QUERIES[name]))
    actual = QUERIES[name](spark, data_dir)
    expected_rows = expected.fetchall()
    assert actual.columns == expected.columns
    for (column, spark_type), sql_type in zip(actual.dtypes, expected.types):
        assert str(sql_type) in SQL_TYPES[spark_type], column
    assert expected_rows or data_dir != sample_dir
    assert_same_rows(actual, expected_rows)
