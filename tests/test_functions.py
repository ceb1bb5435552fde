"""Tests for column expressions and the supply catalog."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.functions import dates
from lowmark.functions.cells import NULL_TOKENS, cell_number, cell_text
from lowmark.functions.text import clean_serial, normalize_header
from lowmark.sources.tables import Tables
from tests.support import by_hand
from tests.support.frames import make_df, collect_sorted_tuples

TEXT_COLUMN = "text"


def evaluate_expression(spark, expression, texts) -> dict:
    df = make_df(spark, {TEXT_COLUMN: "string"}, [(text,) for text in texts])
    return dict(df.select(TEXT_COLUMN, expression).collect())


def test_parse_month_first_date(spark):
    expected = {
        "01/02/2024 08:00": date(2024, 1, 2),
        "01-02-2024": date(2024, 1, 2),
        "02x29x2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["1/2/2024 8:00", "02/29/2023", "13/01/2024", "01/01/0000", "0", "", None]
        ),
    }
    assert (
        evaluate_expression(spark, dates.parse_month_first_date(TEXT_COLUMN), expected)
        == expected
    )


def test_parse_iso_date(spark):
    expected = {
        "2024-01-05 10:00:00": date(2024, 1, 5),
        "2024-01-05x": date(2024, 1, 5),
        **dict.fromkeys(
            ["2024/01/05", "2024-1-5", " 2024-01-05", "2024", "45261", "pending"]
        ),
    }
    assert (
        evaluate_expression(spark, dates.parse_iso_date(TEXT_COLUMN), expected)
        == expected
    )


def test_cell_number(spark):
    expected = {"0": 0, "-1": -1, "29.0": 29, "29.5": 30, " 7 ": 7, "-0.5": 0}
    expected |= dict.fromkeys(
        ["N/A", "", "low", "45%", "1e2", "5.", "7\n", "2147483647.5"]
    )
    assert (
        evaluate_expression(spark, cell_number(F.col(TEXT_COLUMN)), expected)
        == expected
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("0129-. /e٣", max_size=12), min_size=100))
def test_parsers_match_python_reference(spark, texts):
    expected_numbers = {text: by_hand.parse_sheet_number(text) for text in texts}
    assert (
        evaluate_expression(spark, cell_number(F.col(TEXT_COLUMN)), texts)
        == expected_numbers
    )
    expected_dates = {text: by_hand.report_date(text) for text in texts}
    assert (
        evaluate_expression(spark, dates.parse_month_first_date(TEXT_COLUMN), texts)
        == expected_dates
    )


def test_only_exact_null_tokens_become_null(spark):
    expected = dict.fromkeys(NULL_TOKENS) | {
        text: text for text in (" N/A", "Null", "none", "007")
    }
    assert (
        evaluate_expression(spark, cell_text(F.col(TEXT_COLUMN)), expected) == expected
    )


def test_normalization_changes_case_of_ascii_letters_only(spark):
    serials = {" 00qz10 ": "QZ10", "é0": "é0", "000": "", "\t1": "\t1"}
    assert evaluate_expression(spark, clean_serial(TEXT_COLUMN), serials) == serials
    headers = {" Tri-Color Level ": "tri_color_level", "É": "É"}
    assert (
        evaluate_expression(spark, normalize_header(F.col(TEXT_COLUMN)), headers)
        == headers
    )


def test_working_days_match_numpy(spark):
    cases = [
        (date(2024, 3, day), days) for day in range(4, 11) for days in range(1, 17)
    ]
    start, days = F.col("start"), F.col("days")
    result_df = make_df(spark, {"start": "date", "days": "int"}, cases).select(
        "*",
        dates.count_working_days(start, days),
        dates.working_to_calendar_days(start, days),
    )
    for day, count, working_days, calendar_days in collect_sorted_tuples(result_df):
        next_day = day + timedelta(days=1)
        assert working_days == np.busday_count(
            next_day, next_day + timedelta(days=count)
        )
        assert day + timedelta(days=calendar_days) == np.busday_offset(
            day, count, "backward"
        )


@pytest.mark.parametrize(
    "supplies",
    [{}, {"floor": "黑"}, {"black_level": "黑", "grey_level": "黑"}],
    ids=str,
)
def test_invalid_catalog_is_rejected(supplies):
    with pytest.raises(ValueError):
        Catalog(supplies)


def test_default_catalog_matches_exported_catalog(spark, data_root):
    assert Tables(spark, data_root / "sf0.001").catalog == DEFAULT_CATALOG
