"""Parse raw sheet rows into typed snapshots and delivery lines.

Cells are mapped to columns by position; the sheet's own header is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowmark.functions.cells import cell_at, cell_number, cell_text, is_non_empty
from lowmark.operators.skew import lookup
from lowmark.operators.snapshots import parse_report_date
from lowmark.schemas import DELIVERY_LINE_SCHEMA, SNAPSHOT_SCHEMA, Schema, to_ddl

# A level sheet starts with three rows: the print time, the report time (banner) and the header.
BANNER_ROW = 1
HEADER_ROW = 2
MISSING_REPORT_TIME = "0"

# The first cell of a delivery sheet's header, in Simplified Chinese only.
DELIVERY_HEADER = "序号"

LEVEL_SHEET_LAYOUT: Schema = {
    name: dtype for name, dtype in SNAPSHOT_SCHEMA.items() if name != "report_time"
}
_PARSED_LAYOUT: Schema = {
    "file_name": "string",
    "row_idx": "bigint",
    "report_date": "date",
    **SNAPSHOT_SCHEMA,
}


def filter_level_data_rows(df: DataFrame) -> DataFrame:
    """Keep the level sheet rows that describe a device."""
    return df.filter((F.col("row_idx") > HEADER_ROW) & is_non_empty(cell_at(0)))


def filter_delivery_data_rows(df: DataFrame) -> DataFrame:
    """Keep the delivery sheet rows that describe a shipment. Header rows may repeat anywhere."""
    return df.filter(is_non_empty(cell_at(0)) & (cell_at(0) != DELIVERY_HEADER))


def normalize_cells(df: DataFrame, schema: Schema) -> DataFrame:
    """Replace ``cells`` with the typed columns of the given schema.

    Missing cells and null placeholders become null, extra cells are ignored, and all other text
    is preserved exactly.
    """
    text_positions = [
        pos for pos, dtype in enumerate(schema.values()) if dtype == "string"
    ]
    number_positions = [
        pos for pos, dtype in enumerate(schema.values()) if dtype == "int"
    ]

    def build_array_sql(positions: list[int]) -> str:
        return f"CAST(array({', '.join(f'get(cells, {pos})' for pos in positions)}) AS array<string>)"

    # One transform per data type keeps the generated code small regardless of schema width.
    typed = df.withColumns(
        {
            "_text": F.transform(F.expr(build_array_sql(text_positions)), cell_text),
            "_numbers": F.transform(
                F.expr(build_array_sql(number_positions)), cell_number
            ),
        }
    )
    source_exprs = {pos: f"_text[{index}]" for index, pos in enumerate(text_positions)}
    source_exprs |= {
        pos: f"_numbers[{index}]" for index, pos in enumerate(number_positions)
    }
    fields_sql = ", ".join(
        f"{source_exprs[pos]} AS `{name}`" for pos, name in enumerate(schema)
    )
    passthrough_columns = [name for name in df.columns if name != "cells"]
    return typed.withColumn("_row", F.expr(f"struct({fields_sql})")).select(
        *passthrough_columns, "_row.*"
    )


def parse_level_sheets(df: DataFrame) -> DataFrame:
    """Parse each data row into a snapshot, with the report time from its file's banner.

    The banner is attached with a join because a window would put a huge file in a single task.
    """
    banners = df.filter(
        (F.col("row_idx") == BANNER_ROW) & is_non_empty(cell_at(0))
    ).select(
        "file_name",
        cell_text(cell_at(1)).alias("report_time"),
        F.lit(True).alias("has_banner"),
    )
    devices = normalize_cells(filter_level_data_rows(df), LEVEL_SHEET_LAYOUT)
    report_time = F.when(F.col("has_banner"), F.col("report_time")).otherwise(
        MISSING_REPORT_TIME
    )
    joined = lookup(devices, parse_report_date(banners), ["file_name"])
    return joined.withColumn("report_time", report_time).to(
        StructType.fromDDL(to_ddl(_PARSED_LAYOUT))
    )


def parse_delivery_sheets(df: DataFrame) -> DataFrame:
    """Parse each data row into a delivery line, without deduplicating or imputing goods types."""
    lines = normalize_cells(filter_delivery_data_rows(df), DELIVERY_LINE_SCHEMA)
    return lines.select("file_name", "row_idx", *DELIVERY_LINE_SCHEMA)
