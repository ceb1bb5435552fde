"""Arrow functions that list, read and write whole files on executors.

These work around limitations of Spark's built-in file sources, which skip empty files and names
starting with ``_`` or ``.``, cannot take their paths from a DataFrame, and have no binary sink.
"""

import hashlib
import os
import posixpath
import sys
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

from lowmark.sources import xlsx

_ROWS_PER_BATCH = 10_000

FILE_LISTING_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("location", pa.string()),
        ("file_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_ns", pa.int64()),
    ]
)

# Each file split yields its sheet rows followed by one trailer row. The trailer has a null
# ``row_idx`` and holds hashes of the file's bytes and the split's rows, plus any read error.
DECODED_ROW_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("row_idx", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("size_bytes", pa.int64()),
        ("modified_ns", pa.int64()),
        ("bytes_hash", pa.int64()),
        ("rows_hash", pa.int64()),
        ("error", pa.string()),
    ]
)


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop directory URI."""
    scheme, _, path = location.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files at each ``folder``'s ``location`` as ``FILE_LISTING_SCHEMA`` batches."""
    for source in (source for batch in batches for source in batch.to_pylist()):
        filesystem, path = resolve_filesystem(source["location"])
        if isinstance(filesystem, LocalFileSystem):
            entries = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(path)
            )
        else:
            entries = filesystem.get_file_info(FileSelector(path))
        files = (
            (
                source["folder"],
                source["location"],
                entry.base_name,
                entry.size,
                entry.mtime_ns,
            )
            for entry in entries
            if entry.is_file
        )
        while page := list(islice(files, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*page)), FILE_LISTING_SCHEMA)


def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode file splits into ``DECODED_ROW_SCHEMA`` batches.

    Each input row is a listed file with a split index (``share``) and split count (``shares``).
    """
    buffer, buffered_row_count = [], 0
    for file, filesystem, path in _resolve_file_paths(batches):
        for batch in _decode_file(file, filesystem, path):
            buffer.append(batch)
            buffered_row_count += batch.num_rows
            if buffered_row_count >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``location`` and ``file_name``.

    Each file is written to a temporary path next to the target directory and then moved in, so a
    failed task leaves no partial file in that directory.
    """
    file_count = 0
    for file, filesystem, path in _resolve_file_paths(batches):
        temp_path = f"{posixpath.dirname(path)}-{uuid.uuid4().hex}.part"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(file["content"])
        filesystem.move(temp_path, path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _resolve_file_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, FileSystem, str]]:
    location_cache = {}
    for batch in batches:
        for file in batch.to_pylist():
            location = file["location"]
            name = file["file_name"]
            if "/" in name:
                raise ValueError(f"{name!r} is not a plain file name")
            if location not in location_cache:
                location_cache[location] = resolve_filesystem(location)
            filesystem, folder = location_cache[location]
            yield file, filesystem, f"{folder}/{name}"


def _decode_file(file: dict, filesystem: FileSystem, path: str) -> list[pa.RecordBatch]:
    """Decode one file split, returning only the trailer row if it is unreadable.

    The whole split is buffered because corruption may only be detected at the end of the sheet.
    """
    file_key = {"folder": file["folder"], "file_name": file["file_name"]}
    trailer = {
        **file_key,
        "size_bytes": file["size_bytes"],
        "modified_ns": file["modified_ns"],
    }
    batches, trailer["rows_hash"] = [], 0
    try:
        with filesystem.open_input_file(path) as stream:
            content = stream.read()
        trailer["bytes_hash"] = _hash_content(content)
        sheet_rows = xlsx.iter_active_sheet_rows(content, file["share"], file["shares"])
        rows = (
            {**file_key, "row_idx": index, "cells": cells}
            for index, cells in sheet_rows
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            batches.append(pa.RecordBatch.from_pylist(chunk, DECODED_ROW_SCHEMA))
            for row in chunk:
                trailer["rows_hash"] ^= _hash_content(
                    ascii((row["row_idx"], row["cells"])).encode()
                )
    except (xlsx.UnreadableWorkbookError, FileNotFoundError) as exc:
        batches, trailer["error"] = [], str(exc)
    return [*batches, pa.RecordBatch.from_pylist([trailer], DECODED_ROW_SCHEMA)]


def _hash_content(content: bytes) -> int:
    return int.from_bytes(hashlib.sha256(content).digest()[:8], signed=True)


# Pickle these two modules by value so that the package does not have to be installed on the
# executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
