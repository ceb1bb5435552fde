"""Column expressions for supply levels and alert state. The predicates never return null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 30

# An increase of at least this many points indicates a new cartridge; smaller ones are sensor noise.
REPLACEMENT_MIN_INCREASE = 30


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_low(level_col: str, threshold: Column | int) -> Column:
    """Return whether a level is below the threshold. Negative levels are low; nulls are not."""
    return _null_to_false(F.col(level_col) < threshold)


def has_increased(level_col: str, previous_level: Column) -> Column:
    """Return whether a level exceeds ``previous_level``. False if either value is null."""
    return _null_to_false(F.col(level_col) > previous_level)


def sanitize_level(level_col: str) -> Column:
    """Replace negative levels (unknown readings) with null for storage and display."""
    value = F.col(level_col)
    return F.when(value >= 0, value)


def is_replacement() -> Column:
    """Return whether ``level`` rose enough above ``previous_level`` to indicate a new cartridge."""
    return _null_to_false(
        F.col("level") - F.col("previous_level") >= REPLACEMENT_MIN_INCREASE
    )


def points_used() -> Column:
    """Return the drop from ``previous_level`` to ``level``; 0 for an increase or first reading."""
    return F.greatest(F.col("previous_level") - F.col("level"), F.lit(0))


def is_pending() -> Column:
    """Return whether a status row is pending dispatch: low and not previously listed."""
    return (F.col("need_refill") == 1) & (F.col("need_refill_count") == 0)


def is_evaluated_on(run_date: date) -> Column:
    """Return whether a status row was already evaluated on ``run_date``."""
    return F.col("last_update_date").eqNullSafe(F.lit(run_date))


def raises_alert(currently_low: Column, previously_low: Column) -> Column:
    """Return whether a supply becomes pending between two runs with the same threshold.

    True if it has just become low, or if ``level`` is above ``previous_level`` and still low. A
    previously low supply must have had a reading, so its stored level is that reading and no older
    state is needed.
    """
    return currently_low & (
        ~previously_low | has_increased("level", sanitize_level("previous_level"))
    )
