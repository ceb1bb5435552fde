"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row_no row kept digest fingerprint score words item value size length start part "
    "position rank count key piece offset cell root"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=2)) for _ in range(num_words))


LONG_TEXT = random_text(random.Random(0), 70_000)

# Nulls in either column, empty, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Said twice, word for word."),
    (5, "Said twice, word for word."),
    (6, "Ünïcode 語 𠀀 ΟΔΟΣ text"),
    (6, "Another text under a used id"),
    (None, "Nobody's text at all"),
    (None, "one"),
    (7, LONG_TEXT),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = make_df(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(
        3
    )
    return with_conflicting_columns(docs_df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def assert_rows_unmodified(filtered_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that a filter preserved the input schema and the conflicting columns' values."""
    assert filtered_df.dtypes == input_df.dtypes
    assert {row[2:] for row in filtered_df.collect()} <= {
        ("theirs",) * len(CONFLICTING_COLUMNS)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def texts(*values: str | None) -> pa.Array:
    return pa.array(values, pa.string())
