"""Backfill the alert state and all past dispatch lists from the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import DEFAULT_CATALOG, Catalog
from lowmark.functions.levels import is_pending
from lowmark.operators.report import DISPATCH_ATTRIBUTES
from lowmark.operators.schedule_replay import (
    Schedule,
    goods_names_at_registration,
    replay_states,
)
from lowmark.operators.skew import split_by_bloom_filter
from lowmark.plans.publishing import set_list_date
from lowmark.plans.service_tables import DELIVER_STATUS, PRODUCT_LEVEL, set_threshold
from lowmark.schemas import DISPATCH_SCHEMA, SCHEDULED_RUN_SCHEMA, SUPPLY_KEY
from lowmark.sources.dispatch_csv import export_daily_reports
from lowmark.sources.store import Replace, Store, Table
from lowmark.sources.workspace import materialize, scratch_folder

ISSUED_DISPATCH_LISTS = Table(
    "issued_lists", {**SCHEDULED_RUN_SCHEMA, **DISPATCH_SCHEMA}
)


def replay_run_schedule(
    store: Store,
    export_dir: str,
    runs: DataFrame,
    snapshots: DataFrame,
    deliveries: DataFrame,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Replay a schedule of runs from empty state and return each run's dispatch list.

    The final state overwrites the store's state, so daily runs can resume from it. After the
    commit, the dispatch list of each day's last run is exported. The number of Spark jobs does not
    grow with the length of the schedule.
    """
    schedule = Schedule.from_table(runs)
    states = replay_states(snapshots, deliveries, catalog, schedule)
    with scratch_folder(store.spark) as scratch_dir, store.transaction() as transaction:
        states = materialize(states, "states", scratch_dir)
        final_states = states.filter("is_last")
        final_status = final_states.join(
            goods_names_at_registration(final_states, deliveries, schedule),
            SUPPLY_KEY,
            "left",
        )
        stored_levels = final_states.filter(F.col("stored_on").isNotNull())
        transaction.write(
            Replace(
                DELIVER_STATUS,
                final_status.withColumnRenamed("run_date", "last_update_date"),
            ),
            Replace(
                PRODUCT_LEVEL,
                stored_levels.withColumnRenamed("stored_on", "last_update_date"),
            ),
        )
        pending_states = states.filter(is_pending())
        device_attributes = snapshots.select("ingest_order", *DISPATCH_ATTRIBUTES)
        device_attributes, _ = split_by_bloom_filter(
            device_attributes, pending_states.select("ingest_order")
        )
        goods_names = transaction.read(DELIVER_STATUS).select(*SUPPLY_KEY, "goods_name")
        dispatch_lists = transaction.replace(
            ISSUED_DISPATCH_LISTS,
            pending_states.join(device_attributes, "ingest_order").join(
                goods_names, SUPPLY_KEY
            ),
        )
        if schedule.dates:
            set_threshold(
                transaction, schedule.runs.filter("is_last").first().threshold
            )
        set_list_date(transaction, None)
    last_run_per_day = runs.groupBy("run_date").agg(F.max("run_id").alias("run_id"))
    daily_lists = dispatch_lists.join(
        last_run_per_day.select("run_id"), "run_id", "left_semi"
    )
    export_daily_reports(daily_lists, export_dir, schedule.dates)
    return dispatch_lists
