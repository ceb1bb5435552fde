"""State transitions for refill alerts.

A supply is pending dispatch while its flag (``need_refill``) is 1 and its count
(``need_refill_count``) is 0. Each run applies these transitions ("rose" means the level increased):

============  ===  ====  ==========  ======================================
flag, count   low  rose  next state  meaning
============  ===  ====  ==========  ======================================
0, any        no   any   0, 0        healthy
0, any        yes  any   1, 0        newly low: alert raised
1, n          yes  no    1, n + 1    already alerted
1, n          yes  yes   1, 0        refilled but still low: alerted again
1, n          no   yes   0, 0        refilled
1, n          no   no    0, n + 1    no reading, or the threshold was lowered
============  ===  ====  ==========  ======================================

Every transition is a projection over status rows that include the current ``level`` and the stored
``product_level``, so all transitions in a run execute in a single pass with no shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.functions.levels import has_increased, is_low, is_pending, is_evaluated_on


def _update_refill_state(
    status: DataFrame, is_due: Column, new_flag: Column, run_date: date
) -> DataFrame:
    """Update the flag and count in one projection, since the count depends on the previous flag."""
    old_flag = F.col("need_refill")
    old_count = F.col("need_refill_count")
    new_count = F.when(old_flag == 1, old_count + 1).otherwise(0)
    return status.withColumns(
        {
            "need_refill": F.when(is_due, new_flag.cast("int")).otherwise(old_flag),
            "need_refill_count": F.when(is_due, new_count).otherwise(old_count),
            "last_update_date": F.lit(run_date),
        }
    )


def reset_on_refill(status: DataFrame, run_date: date) -> DataFrame:
    """Reset the count where the level increased, and set ``last_update_date`` on every row."""
    is_refilled = has_increased("level", F.col("product_level"))
    return status.withColumns(
        {
            "need_refill_count": F.when(is_refilled, 0).otherwise(
                F.col("need_refill_count")
            ),
            "last_update_date": F.lit(run_date),
        }
    )


def retract_pending(status: DataFrame, run_date: date) -> DataFrame:
    """Retract the alerts raised on the run date and mark them as ``retracted``."""
    should_retract = is_evaluated_on(run_date) & is_pending()
    return status.withColumns(
        {
            "need_refill": F.when(should_retract, 0).otherwise(F.col("need_refill")),
            "last_update_date": F.when(~should_retract, F.col("last_update_date")),
            "retracted": should_retract,
        }
    )


def daily_transition(status: DataFrame, threshold: int, run_date: date) -> DataFrame:
    """Apply the daily transition. Supplies already evaluated today are only checked for a refill."""
    evaluated_status = _update_refill_state(
        status, ~is_evaluated_on(run_date), is_low("level", threshold), run_date
    )
    return reset_on_refill(evaluated_status, run_date)


def first_run_transition(
    status: DataFrame, threshold: int, run_date: date
) -> DataFrame:
    """Apply the first-run transition, flagging low supplies only on ``never_delivered`` devices.

    With no prior state, an earlier delivery may already cover the low level. Supplies skipped for
    that reason are marked ``suppressed``; the next day's run alerts on those that are still low.
    A first run stores its levels beforehand, so no refill check is needed.
    """
    is_due = ~is_evaluated_on(run_date)
    is_low_level = is_low("level", threshold)
    never_delivered = F.col("never_delivered")
    status_with_suppressed = status.withColumn(
        "suppressed", is_due & is_low_level & ~never_delivered
    )
    return _update_refill_state(
        status_with_suppressed, is_due, is_low_level & never_delivered, run_date
    )


def rethreshold_transition(
    status: DataFrame, threshold: Column | int, run_date: date
) -> DataFrame:
    """Retract today's alerts and re-evaluate all supplies at a new threshold, regardless of date."""
    retracted_status = retract_pending(status, run_date)
    evaluated_status = _update_refill_state(
        retracted_status, F.lit(True), is_low("level", threshold), run_date
    )
    return reset_on_refill(evaluated_status, run_date)
