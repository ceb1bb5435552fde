"""Streaming ingestion of workbook files from the input folders."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lowmark.operators.sheets import filter_delivery_data_rows, filter_level_data_rows
from lowmark.schemas import DELIVERIES_FOLDER, FILE_KEY, LEVELS_FOLDER, SHEET_ROW_SCHEMA
from lowmark.sources.inbox import Inbox, is_skipped, scan_workbooks
from lowmark.sources.store import Append, Store, Table, Transaction, Version
from lowmark.sources.workspace import materialize, scratch_folder
from lowmark.streaming.sink import start_job

LANDED_FILES = Table(
    "landed_files", {"folder": "string", "file_name": "string", "error": "string"}
)
LANDED_ROW_TABLES = {
    LEVELS_FOLDER: Table("level_sheet_rows", SHEET_ROW_SCHEMA),
    DELIVERIES_FOLDER: Table("delivery_sheet_rows", SHEET_ROW_SCHEMA),
}

# By default, a file stream ignores files more than a week older than the newest one.
# Copied files can easily be that old.
_MAX_FILE_AGE = "36500d"

# File names that Spark's file sources treat as internal and exclude from listings.
_HIDDEN_FILE_PATTERN = r"^[._]|\._COPYING_$"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core instead of one per file."""
    previous = spark.conf.get(_LISTING_PARALLELISM_KEY, None)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, previous or spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def watch_inbox(
    spark: SparkSession, inbox: Inbox, max_files: int | None = None
) -> DataFrame:
    """Stream metadata for new files with the schema of ``Inbox.files``, without reading content.

    If set, ``max_files`` limits the number of files per folder in each micro-batch.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_name = F.substring_index("path", "/", -1)
    streams = [
        reader.load(location)
        .filter(F.col("path") == F.concat(F.lit(f"{location}/"), file_name))
        .select(
            F.lit(folder).alias("folder"),
            F.lit(location).alias("location"),
            file_name.alias("file_name"),
            F.col("length").alias("size_bytes"),
            (F.unix_micros("modificationTime") * 1000).alias("modified_ns"),
        )
        for folder, location in inbox.locations(spark).items()
    ]
    return reduce(DataFrame.union, streams)


def _resolve_batch_files(batch_df: DataFrame, inbox: Inbox) -> DataFrame:
    """Add the files that ``watch_inbox`` misses to a micro-batch and deduplicate by file key.

    A file stream never reports empty or hidden files, and it duplicates a folder's files when
    one of their names contains a wildcard character.
    """
    is_empty_or_hidden = (F.col("size_bytes") == 0) | F.col("file_name").rlike(
        _HIDDEN_FILE_PATTERN
    )
    files_df = batch_df.unionByName(
        inbox.files(batch_df.sparkSession).filter(is_empty_or_hidden)
    )
    return files_df.dropDuplicates(FILE_KEY)


def ingest_new_files(
    inbox: Inbox,
    store: Store,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest the data rows of each new workbook exactly once, into one table per folder.

    Row keys are not validated. Unreadable files are recorded with their error and do not stop
    the stream.
    """

    def ingest_files(transaction: Transaction, files_df: DataFrame) -> None:
        with scratch_folder(store.spark) as scratch_dir:
            new_files_df = materialize(
                _filter_new_files(transaction, files_df), "files", scratch_dir
            )
            workbooks = scan_workbooks(new_files_df, scratch_dir)
            transaction.write(
                Append(LANDED_FILES, workbooks.files),
                Append(
                    LANDED_ROW_TABLES[LEVELS_FOLDER],
                    filter_level_data_rows(workbooks.rows_of(LEVELS_FOLDER)),
                ),
                Append(
                    LANDED_ROW_TABLES[DELIVERIES_FOLDER],
                    filter_delivery_data_rows(workbooks.rows_of(DELIVERIES_FOLDER)),
                ),
            )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        ingest_files(transaction, _resolve_batch_files(batch_df, inbox))

    # Hidden files never trigger a micro-batch, so ingest any that arrived since the last one now.
    hidden_files_df = inbox.files(store.spark).filter(
        F.col("file_name").rlike(_HIDDEN_FILE_PATTERN) & ~is_skipped()
    )
    if not _filter_new_files(store.current(), hidden_files_df).isEmpty():
        with store.transaction() as transaction:
            ingest_files(transaction, hidden_files_df)
    stream_df = watch_inbox(store.spark, inbox, max_files)
    return start_job(
        LANDED_FILES.name, stream_df, store, process_batch, trigger_interval
    )


def read_landed_files(version: Version) -> DataFrame:
    """Return every ingested file with its ``readable`` flag and ``landed_rows`` count."""
    row_dfs = [
        version.read(table).select(F.lit(folder).alias("folder"), "file_name")
        for folder, table in LANDED_ROW_TABLES.items()
    ]
    row_counts_df = reduce(DataFrame.union, row_dfs).groupBy(*FILE_KEY).count()
    return (
        version.read(LANDED_FILES)
        .join(row_counts_df, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            F.col("error").isNull().alias("readable"),
            F.coalesce("count", F.lit(0)).alias("landed_rows"),
        )
    )


def _filter_new_files(version: Version, files_df: DataFrame) -> DataFrame:
    return files_df.join(version.read(LANDED_FILES), FILE_KEY, "left_anti")
