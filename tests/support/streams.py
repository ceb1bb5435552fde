"""Helpers for sending input to streaming jobs and inspecting their output."""

import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from lowmark.schemas import to_ddl
from lowmark.sources.store import Version
from lowmark.sources.tables import TABLE_SCHEMAS
from tests.support.frames import make_arrow_table


class FileStreamSource:
    """A directory that tests write Parquet files to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, root, table: str):
        self.layout = TABLE_SCHEMAS[table]
        self.folder = root / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(to_ddl(self.layout)).parquet(
            str(self.folder)
        )

    def send(self, *rows) -> None:
        pq.write_table(
            make_arrow_table(self.layout, rows), self.folder / f"{uuid.uuid4()}.parquet"
        )


def count_rows_written(version: Version) -> dict[str, int]:
    """Return the number of rows a version wrote to each table, omitting zero counts."""
    root = Path(str(version.store.root).removeprefix("file:"))
    row_counts = Counter()
    for file in root.glob(f"*/segment={version.number}-*/**/*.parquet"):
        row_counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows
    return +row_counts
