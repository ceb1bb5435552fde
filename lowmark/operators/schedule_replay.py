"""Closed-form replay of a full schedule: first run, daily runs, reruns and threshold changes.

Three properties extend ``lowmark.operators.replay`` to multiple runs a day at varying thresholds:

* All runs on the same day read the same rows, so levels are computed once per day and shared.
* A rerun (same day, same threshold) skips evaluation. Every other run is an evaluating run: it
  sets the flag from the level, and resets the count if the flag was 0.
* A reset count stays 0 for the rest of that day, because a threshold change retracts the day's
  alerts before counting. From the next day on, each evaluating run increments it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import has_increased, is_low, is_pending, sanitize_level
from lowmark.operators.daily_levels import cumulative_window
from lowmark.operators.deliveries import filter_typed_products
from lowmark.operators.replay import devices_by_day, with_delivered, with_first_run_day
from lowmark.operators.skew import lookup
from lowmark.operators.snapshots import explode_supplies
from lowmark.schemas import SCHEDULED_RUN_SCHEMA, SUPPLY_KEY, Schema, to_ddl

# A schedule has only a few runs a day regardless of fleet size, so this limit covers centuries.
MAX_RUNS = 500_000

_RUN_LAYOUT: Schema = {
    **SCHEDULED_RUN_SCHEMA,
    "day": "int",
    "is_last": "boolean",
    "stores_levels": "boolean",
    "judges": "boolean",
    "judgements": "int",
    "judgements_by_night": "int",
}


@dataclass(frozen=True)
class Schedule:
    """The runs requested by an operator, with columns derived from their order.

    ``judgements`` is the running count of evaluating runs, and ``judgements_by_night`` is that
    count at the end of the run's day.
    """

    runs: DataFrame
    dates: list[date]

    @classmethod
    def from_table(cls, table: DataFrame) -> Schedule:
        """Build an ordered schedule from a table of ``run_id``, ``run_date`` and ``threshold``."""
        runs = [
            row.asDict()
            for row in table.select(*SCHEDULED_RUN_SCHEMA).take(MAX_RUNS + 1)
        ]
        if len(runs) > MAX_RUNS:
            raise ValueError(f"A schedule cannot have more than {MAX_RUNS} runs")
        runs.sort(key=lambda run: (run["run_date"], run["run_id"]))

        end_of_day_counts: dict[date, int] = {}
        evaluation_count = 0
        for previous, run in zip(runs[:1] + runs, runs):
            threshold_changed = run["threshold"] != previous["threshold"]
            should_evaluate = (
                threshold_changed or run["run_date"] not in end_of_day_counts
            )
            evaluation_count += should_evaluate
            end_of_day_counts[run["run_date"]] = evaluation_count
            run.update(
                stores_levels=not threshold_changed,
                judges=should_evaluate,
                judgements=evaluation_count,
            )
            run.update(day=len(end_of_day_counts) - 1, is_last=run is runs[-1])
        for run in runs:
            run["judgements_by_night"] = end_of_day_counts[run["run_date"]]

        arrow_table = pa.table(
            {name: [run[name] for run in runs] for name in _RUN_LAYOUT}
        )
        return cls(
            table.sparkSession.createDataFrame(arrow_table, to_ddl(_RUN_LAYOUT)),
            list(end_of_day_counts),
        )


def replay_states(
    snapshots: DataFrame, deliveries: DataFrame, catalog: Catalog, schedule: Schedule
) -> DataFrame:
    """Return each run's pending supplies, plus all tracked supplies after the ``is_last`` run.

    A run reads only the data loaded by its date. Each row has the flag and count,
    ``product_level`` and its ``stored_on`` date, ``since`` (the day the supply was first tracked),
    and the ``ingest_order`` of the snapshot that the run used.
    """
    array_columns = ("since", "level", "previous_level", "stored", "previous_stored")
    devices = _devices_by_run(snapshots, deliveries, catalog, schedule)
    is_flagged = is_low("level", F.col("flags_below"))
    was_flagged = is_low("previous_level", F.col("previous_flags_below"))
    is_reset = (F.col("judges") & ~was_flagged) | has_increased(
        "level", sanitize_level("previous_stored")
    )

    # Every streak of flagged runs starts with a reset, so the runs before it need not be sorted.
    supplies = explode_supplies(devices, catalog, *array_columns).filter(
        F.col("since").isNotNull()
        & (is_flagged | (F.col("day") == len(schedule.dates) - 1))
    )
    supply_window = cumulative_window(
        Window.partitionBy(*SUPPLY_KEY).orderBy("day", "run_id")
    )
    count_at_reset = F.max(F.when(is_reset, F.col("judgements_by_night"))).over(
        supply_window
    )
    return supplies.select(
        *SCHEDULED_RUN_SCHEMA,
        "is_last",
        *SUPPLY_KEY,
        "since",
        "ingest_order",
        is_flagged.cast("int").alias("need_refill"),
        F.greatest(F.col("judgements") - count_at_reset, F.lit(0)).alias(
            "need_refill_count"
        ),
        sanitize_level("stored").alias("product_level"),
        F.when(F.col("stored").isNotNull(), F.col("stored_on")).alias("stored_on"),
    ).filter(is_pending() | F.col("is_last"))


def _devices_by_run(
    snapshots: DataFrame, deliveries: DataFrame, catalog: Catalog, schedule: Schedule
) -> DataFrame:
    """Return one row per device and run, with its ``stored`` levels and the previous run's values.

    ``stored`` holds the levels after the run. ``flags_below`` is the run's threshold, or null
    while the first-run exemption applies to the device.
    """
    devices = devices_by_day(snapshots, catalog, schedule.dates, as_loaded=True)
    initial_deliveries = with_first_run_day(
        deliveries, F.col("load_date"), schedule.dates[:1]
    )
    device_window = Window.partitionBy("serial_number").orderBy("day", "run_id")
    is_exempt = F.col("delivered") & (F.col("judgements") == 1)

    def last_stored_value(name: str) -> Column:
        return F.last(F.when(F.col("stores_levels"), F.col(name)), True).over(
            cumulative_window(device_window)
        )

    lag_columns = ("level", "stored", "flags_below")
    return (
        with_delivered(devices, initial_deliveries)
        .join(F.broadcast(schedule.runs), "day")
        .withColumns(
            {
                "flags_below": F.when(~is_exempt, F.col("threshold")),
                "stored": last_stored_value("last_reading"),
                "stored_on": last_stored_value("run_date"),
            }
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(device_window)
                for name in lag_columns
            }
        )
    )


def goods_names_at_registration(
    supplies: DataFrame, deliveries: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return the ``goods_name`` assigned to each supply on its registration day (``since``).

    The name comes from the supply's first delivery line among those loaded by then, with missing
    types imputed from the same lines. A late-arriving line with an earlier ``ingest_order`` can
    change its product's type, so each product has a short history of types, each with the day it
    takes effect.
    """
    lines = with_first_run_day(deliveries, F.col("load_date"), schedule.dates)
    first_typed_line = F.min(F.struct("ingest_order", "goods_type")).alias("first")
    running_min = F.min("first").over(
        cumulative_window(Window.partitionBy("goods_name").orderBy("day"))
    )
    type_history = (
        filter_typed_products(lines)
        .groupBy("goods_name", "day")
        .agg(first_typed_line)
        .withColumn("best", running_min)
        .filter(F.col("first") == F.col("best"))
        .groupBy("goods_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "first.goods_type"))).alias(
                "types"
            )
        )
    )
    distinct_lines = lines.groupBy(
        F.col("serial").alias("serial_number"), "goods_name", "goods_type", "day"
    ).agg(F.min("ingest_order").alias("ingest_order"))

    explicit_type = F.when(
        F.col("goods_type").isNotNull(), F.array(F.struct("day", "goods_type"))
    )
    candidates = (
        lookup(distinct_lines, type_history, ["goods_name"])
        .withColumn("types", F.coalesce(explicit_type, "types"))
        .select("*", F.posexplode("types").alias("turn", "typed"))
        .select(
            "serial_number",
            "typed.goods_type",
            "goods_name",
            "ingest_order",
            F.greatest("day", "typed.day").alias("from_day"),
            F.get("types", F.col("turn") + 1)["day"].alias("until_day"),
        )
    )
    return (
        lookup(candidates, supplies.select(*SUPPLY_KEY, "since"), SUPPLY_KEY, "inner")
        .filter("from_day <= since AND (until_day IS NULL OR since < until_day)")
        .groupBy(*SUPPLY_KEY)
        .agg(F.min_by("goods_name", "ingest_order").alias("goods_name"))
    )
