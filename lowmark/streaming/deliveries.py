"""Streaming jobs for delivery lines. The input has the schema of ``past_delivery_data``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowmark.catalog import Catalog
from lowmark.operators.deliveries import to_shipments, known_goods_types
from lowmark.operators.skew import lookup
from lowmark.operators.snapshots import (
    drop_undated,
    drop_missing_serials,
    parse_report_date,
    unpivot_levels,
)
from lowmark.schemas import SUPPLY_SCHEMA, SUPPLY_KEY
from lowmark.sources.store import Append, Patch, Store, Table, Transaction
from lowmark.sources.workspace import materialize, scratch_folder
from lowmark.streaming.sink import start_job

_LINE_SCHEMA = {"delivery_id": "bigint", "serial": "string"}

PRODUCT_TYPES = Table(
    "product_types",
    {"goods_name": "string", "known_type": "string", "typed_by": "bigint"},
)
PENDING_LINES = Table("waiting_lines", {**_LINE_SCHEMA, "goods_name": "string"})
DELIVERY_REPAIRS = Table(
    "delivery_repairs",
    {
        **PENDING_LINES.layout,
        "goods_type": "string",
        "source_delivery_id": "bigint",
        "waited": "boolean",
    },
)

# Delivery arrivals and full-level readings. The readings have a null ``delivery_id``.
# Dates are bucketed into periods the length of the install window.
INSTALL_EVENTS = Table(
    "fitting_events",
    {**SUPPLY_SCHEMA, "day": "date", "delivery_id": "bigint", "period": "bigint"},
    partition_by=("period",),
)
DELIVERY_CONFIRMATIONS = Table(
    "delivery_confirmations",
    {
        **_LINE_SCHEMA,
        "goods_type": "string",
        "confirmed_date": "date",
        "days_to_fit": "int",
    },
    key=("delivery_id",),
)

# A delivery counts as installed if its supply's level is in this range within this many days of
# arrival.
FULL_LEVELS = (90, 100)
INSTALL_WINDOW_DAYS = 30

_CLEANUP_INTERVAL_VERSIONS = 64


def stream_delivery_repair(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Backfill missing goods types, appending lines to ``DELIVERY_REPAIRS`` once the type is known.

    Until then, lines are buffered in ``PENDING_LINES``, so any number can be pending for one
    product. Each product's type is recorded only once, so resolved lines left in that table are
    never emitted again and only need periodic cleanup.
    """

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_types_df = known_goods_types(
            batch_df.withColumn("ingest_order", F.col("delivery_id"))
        )
        new_types_df = batch_types_df.join(
            transaction.read(PRODUCT_TYPES), "goods_name", "left_anti"
        )
        new_types_df = transaction.append(PRODUCT_TYPES, new_types_df)
        types_df = transaction.read(PRODUCT_TYPES)
        is_untyped = F.col("goods_type").isNull()

        incoming_df = lookup(
            PENDING_LINES.conform(batch_df.filter(is_untyped)), types_df, ["goods_name"]
        )
        resolved_df = lookup(
            transaction.read(PENDING_LINES), new_types_df, ["goods_name"], "inner"
        )
        repairs_df = resolved_df.union(
            incoming_df.dropna(subset="known_type")
        ).withColumns(
            {
                "goods_type": F.col("known_type"),
                "source_delivery_id": F.col("typed_by"),
                "waited": F.col("typed_by") > F.col("delivery_id"),
            }
        )
        pending_df = incoming_df.filter(F.col("known_type").isNull())
        transaction.write(
            Append(DELIVERY_REPAIRS, repairs_df), Append(PENDING_LINES, pending_df)
        )
        if transaction.number % _CLEANUP_INTERVAL_VERSIONS == 0:
            pending_df = lookup(
                transaction.read(PENDING_LINES), types_df, ["goods_name"], "left_anti"
            )
            transaction.replace(PENDING_LINES, pending_df)

    valid_df = deliveries.filter(F.col("goods_name").isNotNull())
    lines_df = valid_df.select(*PENDING_LINES.layout, "goods_type")
    return start_job(DELIVERY_REPAIRS.name, lines_df, store, apply_batch, every)


def stream_delivery_confirmation(
    deliveries: DataFrame,
    snapshots: DataFrame,
    store: Store,
    catalog: Catalog,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the date of each delivery's first full-level reading into ``DELIVERY_CONFIRMATIONS``.

    Either side of the join may arrive first and arbitrarily late, and a late report can move a
    confirmation to an earlier date. Both sides are therefore persisted, and each batch reads only
    the period partitions at or adjacent to its own dates.
    """
    arrivals_df = (
        to_shipments(deliveries)
        .filter(F.col("goods_type").isin(catalog.goods_types))
        .select(*SUPPLY_KEY, F.col("arrival_day").alias("day"), "delivery_id")
        .dropna()
    )
    full_readings_df = (
        unpivot_levels(
            drop_undated(drop_missing_serials(parse_report_date(snapshots))), catalog
        )
        .filter(F.col("level").between(*FULL_LEVELS))
        .select(*SUPPLY_KEY, F.col("report_date").alias("day"))
    )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deduplicated_df = batch_df.distinct().withColumn(
            "period", _date_bucket(F.col("day"))
        )
        existing_df = transaction.read(INSTALL_EVENTS)
        new_df = transaction.append(INSTALL_EVENTS, deduplicated_df)
        batch_periods = new_df.agg(F.collect_set("period")).first()[0]
        periods_to_read = {
            period + offset for period in batch_periods for offset in (-1, 0, 1)
        }
        existing_df = existing_df.filter(F.col("period").isin(periods_to_read))
        matches_df = _match_confirmations(new_df, existing_df.union(new_df)).union(
            _match_confirmations(existing_df, new_df)
        )
        with scratch_folder(store.spark) as scratch:
            matches_df = materialize(matches_df, "found", scratch)
            earliest_df = (
                transaction.read_matching(
                    DELIVERY_CONFIRMATIONS, matches_df.select("delivery_id")
                )
                .unionByName(matches_df)
                .groupBy(*_LINE_SCHEMA, "goods_type")
                .agg(
                    *[
                        F.min(name).alias(name)
                        for name in ("confirmed_date", "days_to_fit")
                    ]
                )
            )
            transaction.write(Patch(DELIVERY_CONFIRMATIONS, earliest_df))

    events_df = arrivals_df.unionByName(full_readings_df, allowMissingColumns=True)
    return start_job(DELIVERY_CONFIRMATIONS.name, events_df, store, apply_batch, every)


def _date_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / (INSTALL_WINDOW_DAYS + 1))


def _match_confirmations(
    arrival_events: DataFrame, level_events: DataFrame
) -> DataFrame:
    """Match arrivals to full-level readings in their install window, at most two rows per line.

    To avoid join fan-out, each line joins to one short array of dates per period that its window
    overlaps, rather than to individual readings.
    """
    day = F.col("day")
    window_end = F.date_add(day, INSTALL_WINDOW_DAYS)
    full_days_df = (
        level_events.filter(F.col("delivery_id").isNull())
        .groupBy(*SUPPLY_KEY, "period")
        .agg(F.collect_set(day).alias("full_days"))
    )
    lines_df = arrival_events.filter(F.col("delivery_id").isNotNull()).withColumn(
        "period", F.explode(F.sequence(_date_bucket(day), _date_bucket(window_end)))
    )
    confirmed_date = F.array_min(
        F.filter("full_days", lambda full_day: full_day.between(day, window_end))
    )
    return (
        lookup(lines_df, full_days_df, [*SUPPLY_KEY, "period"], "inner")
        .filter(confirmed_date.isNotNull())
        .select(
            "delivery_id",
            F.col("serial_number").alias("serial"),
            "goods_type",
            confirmed_date.alias("confirmed_date"),
            F.datediff(confirmed_date, day).alias("days_to_fit"),
        )
    )
