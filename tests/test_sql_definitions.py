"""Check that each query returns the same schema and rows as its SQL definition."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lowmark.queries.definitions import load_sql_definitions
from lowmark.queries.index import discover_queries
from tests.support.frames import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, tables_dir, name):
    expected = run_sql(tables_dir, SQL_DEFINITIONS[name])
    actual = discover_queries()[name](spark, tables_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())
