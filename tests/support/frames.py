"""Helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lowmark.schemas import Schema
from lowmark.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing fields are null."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(folder: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
    )


def read_table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, using only the columns of ``actual``.

    Doubles are compared to 12 significant digits.
    """

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)

    columns = actual.columns
    actual_counts = to_multiset(collect_dicts(actual))
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{columns}\n{len(extra)} unexpected, such as {extra[:3]}"
        f"\n{len(missing)} missing, such as {missing[:3]}"
    )
