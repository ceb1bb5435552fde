"""Default settings and workspace helpers shared by the queries."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lowmark.functions.levels import DEFAULT_THRESHOLD
from lowmark.plans.maintenance import adopt_tables
from lowmark.sources.inbox import Inbox, restore_inbox
from lowmark.sources.store import Store
from lowmark.sources.tables import Tables
from lowmark.sources.workspace import new_workspace_path

# The export date of the tables and the threshold used to compute their state.
RUN_DATE = date(2024, 3, 29)
THRESHOLD = DEFAULT_THRESHOLD

CANDIDATE_THRESHOLDS = tuple(range(10, 55, 5))

HISTORY_TABLES = ("consumable_levels", "past_delivery_data")
STATE_TABLES = ("deliver_status", "product_level")


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the workspace."""
    return Store(spark, new_workspace_path(spark, "store"))


def create_seeded_store(
    tables: Tables, *table_names: str, threshold: int | None = None
) -> Store:
    """Create a store seeded with the named exported tables."""
    store = create_store(tables.spark)
    adopt_tables(store, tables, table_names, threshold)
    return store


def get_export_dir(store: Store) -> str:
    """Return the dispatch list export directory for a query's store."""
    return f"{store.root}/exports"


def unpack_inbox(tables: Tables, folder: str | None = None) -> Inbox:
    """Restore the archived input files to a new inbox, optionally limited to one ``folder``."""
    archive = tables.read("inbox_files")
    if folder is None:
        return restore_inbox(archive, new_workspace_path(tables.spark, "inbox"))
    archive = archive.filter(F.col("folder") == folder)
    inbox = restore_inbox(archive, new_workspace_path(tables.spark, "inbox"))
    return Inbox(**{folder: getattr(inbox, folder)})
