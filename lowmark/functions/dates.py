"""Date parsing and calendar arithmetic. Malformed text parses to null instead of raising."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_month_first_date(column: str) -> Column:
    """Parse the leading date of text such as ``03/28/2024 07:00``, allowing any separators."""
    year, month, day = (F.substring(column, *span) for span in ((7, 4), (1, 2), (4, 2)))
    well_formed = F.col(column).rlike(r"(?s)^\d\d.\d\d.(?!0000)\d{4}")
    return F.when(well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(column: str) -> Column:
    """Parse the leading date of text such as ``2024-03-28 10:30:00``."""
    date_text = F.substring(column, 1, 10)
    return F.when(
        date_text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_text.try_cast("date")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would shift by the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def count_working_days(start: Column, calendar_days: Column) -> Column:
    """Count the working days (Monday to Friday) in the ``calendar_days`` days after ``start``."""

    def working_days_since_monday(days: Column) -> Column:
        return F.floor(days / 7) * 5 + F.least(days % 7, F.lit(4))

    weekday = F.weekday(start)
    return working_days_since_monday(
        weekday + calendar_days
    ) - working_days_since_monday(weekday)


def working_to_calendar_days(start: Column, working_days: Column) -> Column:
    """Convert an offset from ``start`` in working days to an offset in calendar days."""
    weekday = F.weekday(start)
    monday_offset = F.least(weekday, F.lit(4)) + working_days
    return F.greatest(
        F.floor(monday_offset / 5) * 7 + monday_offset % 5 - weekday, F.lit(0)
    )
