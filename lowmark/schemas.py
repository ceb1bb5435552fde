"""Table schemas. Sheet cells map to columns by position, so column order is part of the format."""

from collections.abc import Mapping

# Column name -> Spark SQL type.
Schema = Mapping[str, str]

# The first ten cells of a level sheet row.
DEVICE_ATTRIBUTES = (
    "customer_name",
    "country",
    "region",
    "site",
    "building",
    "floor",
    "product_model_name",
    "asset_number",
    "serial_number",
    "usage_count_date",
)

# The next 36 cells: percent remaining, null if not installed, negative if unknown.
LEVEL_COLUMNS = (
    "black_level",
    "cyan_level",
    "magenta_level",
    "yellow_level",
    "light_cyan_level",
    "light_magenta_level",
    "tri_color_level",
    "bonding_agent_level",
    "staple_level",
    "staple_second_level",
    "staple_third_level",
    "cyan_drum_level",
    "yellow_drum_level",
    "magenta_drum_level",
    "black_drum_level",
    "drum_kit_level",
    "transfer_kit_level",
    "fuser_kit_level",
    "cleaning_kit_level",
    "maintenance_combo_kit_level",
    "document_feeder_kit_level",
    "roller_level",
    "grey_level",
    "light_grey_level",
    "photo_black_level",
    "matte_black_level",
    "red_level",
    "green_level",
    "blue_level",
    "gloss_enhancer_level",
    "pen_wipe_level",
    "collection_unit_level",
    "black_developer_maintenance_level",
    "cyan_developer_maintenance_level",
    "magenta_developer_maintenance_level",
    "yellow_developer_maintenance_level",
)

# One row per device per level report.
SNAPSHOT_SCHEMA: Schema = {
    "report_time": "string",
    **dict.fromkeys(DEVICE_ATTRIBUTES, "string"),
    **dict.fromkeys(LEVEL_COLUMNS, "int"),
}

# The 14 cells of a delivery sheet row. The spare column is intentionally spelled "unamed".
DELIVERY_LINE_SCHEMA: Schema = {
    "serial": "string",
    "model": "string",
    "case_id": "string",
    "company_name": "string",
    "order_date": "string",
    "arrive_date": "string",
    "goods_receiver_name": "string",
    "address": "string",
    "goods_receiver_phone": "string",
    "goods_name": "string",
    "quantity": "int",
    "remark": "string",
    "goods_type": "string",
    "unamed": "string",
}

# A decoded sheet row: its zero-based index and its cells starting at column A.
SHEET_ROW_SCHEMA: Schema = {
    "file_name": "string",
    "row_idx": "bigint",
    "cells": "array<string>",
}

# A supply: one type of consumable in one device.
SUPPLY_SCHEMA: Schema = {"serial_number": "string", "goods_type": "string"}

# A supply's alert state: ``need_refill`` flags it as low, and ``need_refill_count`` is the number
# of runs since it appeared on the dispatch list.
STATUS_SCHEMA: Schema = {
    **SUPPLY_SCHEMA,
    "last_update_date": "date",
    "goods_name": "string",
    "need_refill": "int",
    "need_refill_count": "int",
}

# The stored level that the next run compares against to detect a refill.
STORED_LEVEL_SCHEMA: Schema = {
    **SUPPLY_SCHEMA,
    "last_update_date": "date",
    "product_level": "int",
}

# A row of the dispatch list.
DISPATCH_SCHEMA: Schema = {
    "product_model_name": "string",
    "serial_number": "string",
    "asset_number": "string",
    "goods_name": "string",
    "goods_type": "string",
    "product_level": "int",
    "site": "string",
    "region": "string",
    "customer_name": "string",
    "building": "string",
    "floor": "string",
    "usage_count_date": "string",
}

# A service desk request to look up or reset (re-arm) a supply's alert state.
REQUEST_SCHEMA: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "request_type": "string",
    **SUPPLY_SCHEMA,
}

# A run scheduled by the operator, with the threshold in effect.
SCHEDULED_RUN_SCHEMA: Schema = {
    "run_id": "bigint",
    "run_date": "date",
    "threshold": "int",
}

# A threshold set by the operator, with the time it takes effect.
SETTING_SCHEMA: Schema = {
    "setting_id": "bigint",
    "set_at": "timestamp_ntz",
    "threshold": "int",
}

# A supply added to or removed from the day's dispatch list, with its raw level at event time.
DISPATCH_EVENT_SCHEMA: Schema = {
    "event_time": "timestamp_ntz",
    "action": "string",
    "threshold": "int",
    "level": "int",
    **DISPATCH_SCHEMA,
}

SUPPLY_KEY = list(SUPPLY_SCHEMA)
SNAPSHOT_KEY = ["report_time", "serial_number"]
FILE_KEY = ["folder", "file_name"]

# Valid values of the ``folder`` column.
LEVELS_FOLDER = "levels"
DELIVERIES_FOLDER = "deliveries"


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
