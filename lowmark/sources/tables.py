"""Access to a folder of tables exported from the service, each stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark import schemas
from lowmark.catalog import Catalog
from lowmark.operators.snapshots import parse_report_date

TABLE_SCHEMAS: dict[str, schemas.Schema] = {
    "consumable_levels": {
        "snapshot_id": "bigint",
        "load_date": "date",
        **schemas.SNAPSHOT_SCHEMA,
    },
    "past_delivery_data": {
        "delivery_id": "bigint",
        "load_date": "date",
        **schemas.DELIVERY_LINE_SCHEMA,
    },
    "deliver_status": schemas.STATUS_SCHEMA,
    "product_level": schemas.STORED_LEVEL_SCHEMA,
    "level_sheet_rows": schemas.SHEET_ROW_SCHEMA,
    "delivery_sheet_rows": schemas.SHEET_ROW_SCHEMA,
    "status_requests": schemas.REQUEST_SCHEMA,
    "run_schedule": schemas.SCHEDULED_RUN_SCHEMA,
    "threshold_settings": schemas.SETTING_SCHEMA,
    "supply_catalog": {"level_column": "string", "goods_type": "string"},
    "inbox_files": {
        "file_name": "string",
        "folder": "string",
        "arrived_at": "timestamp_ntz",
        "content": "binary",
    },
}


class Tables:
    """Reads the tables in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without applying any transformations."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new table to the folder. Fails if it already exists."""
        df.select(*TABLE_SCHEMAS[name]).write.parquet(self.path(name))

    def snapshots(self) -> DataFrame:
        """Read the level history, adding ``report_date`` and ``ingest_order`` for the operators."""
        history_df = parse_report_date(self.read("consumable_levels"))
        return history_df.withColumn("ingest_order", F.col("snapshot_id"))

    def deliveries(self) -> DataFrame:
        """Read the delivery history, adding ``ingest_order`` for the operators."""
        return self.read("past_delivery_data").withColumn(
            "ingest_order", F.col("delivery_id")
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of tracked supplies."""
        return Catalog.from_table(self.read("supply_catalog"))
