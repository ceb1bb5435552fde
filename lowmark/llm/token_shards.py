"""Storage for a tokenized corpus as grammar-compressed binary shards with random access.

A corpus is a directory with ``shards/*.rpr`` and a Parquet ``manifest`` that lists them in order.
Only shards in the manifest belong to the corpus. Spark commits the manifest last, so files left by
failed or duplicate task attempts are never read.

A shard file is ``MAGIC`` followed by eight little-endian arrays: the six ``Grammar`` arrays, the
document ids, and the document start offsets, ending with the total token count. Each array is
stored as its NumPy type code padded to eight bytes, its length in eight bytes, and its data padded
to a multiple of eight bytes. A memory-mapped file can therefore be read without copying.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lowmark.llm.frames import to_global_offset, select_keyed_texts
from lowmark.llm.grammar import Grammar, compress
from lowmark.llm.tokens import ID_BYTES, DocumentEncoder
from lowmark.sources.file_tasks import resolve_filesystem
from lowmark.sources.filesystem import SharedPath
from lowmark.sources.workspace import materialize, scratch_folder, write_table

MAGIC = b"REPAIR01"
SHARD_TOKENS = 1 << 21
_DECODE_BATCH_TOKENS = 1 << 18
_ARRAY_HEADER_FORMAT = "<8sQ"

_WRITTEN_SHARD_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("range_no", pa.int32())]
    + [
        (name, pa.int64())
        for name in (
            "first_doc_id",
            "last_doc_id",
            "n_docs",
            "start",
            "n_tokens",
            "n_bytes",
        )
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Shard:
    """A block of consecutive documents. Null ids come last and are omitted from ``doc_ids``."""

    grammar: Grammar
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, documents: list[tuple[int | None, bytes]]) -> "Shard":
        """Build a shard by compressing ``(doc_id, encoded_text)`` pairs."""
        doc_ids, encoded = zip(*documents)
        return cls(
            compress(np.frombuffer(b"".join(encoded), "<u4")),
            np.array([doc_id for doc_id in doc_ids if doc_id is not None], np.int64),
            np.cumsum([0, *map(len, encoded)]) // ID_BYTES,
        )

    @classmethod
    def from_buffer(cls, buffer: bytes) -> "Shard":
        """Return a zero-copy view of a shard file's bytes or memory map, without decoding it."""
        if buffer[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a token shard")
        arrays, offset = [], len(MAGIC)
        for _ in range(len(fields(Grammar)) + 2):
            type_code, length = struct.unpack_from(_ARRAY_HEADER_FORMAT, buffer, offset)
            offset += struct.calcsize(_ARRAY_HEADER_FORMAT)
            arrays.append(
                np.frombuffer(buffer, type_code.rstrip(b"\0").decode(), length, offset)
            )
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(Grammar(*arrays[:-2]), *arrays[-2:])

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        parts = [MAGIC]
        for array in (*vars(self.grammar).values(), self.doc_ids, self.starts):
            array = array.astype(array.dtype.newbyteorder("<"), copy=False)
            header = struct.pack(
                _ARRAY_HEADER_FORMAT, array.dtype.str.encode(), len(array)
            )
            parts += [header, array.tobytes(), bytes(-array.nbytes % 8)]
        return b"".join(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.grammar.decode(self.starts[index], self.starts[index + 1])


def write_corpus(
    docs: DataFrame,
    encoder: DocumentEncoder,
    corpus_dir: str,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write documents to a new corpus directory in ascending id order, and return the manifest.

    A shard is closed once it reaches ``shard_tokens``, so documents never span shards. A null or
    empty text is encoded as just the end token. Every row is written: null ids sort last, and
    duplicate ids are ordered by text hash. Empty input gives an empty manifest.
    """
    root = SharedPath(docs.sparkSession, corpus_dir)
    if (root / "manifest").exists():
        raise FileExistsError(f"{root} holds a corpus already")
    (root / "shards").make_folder()
    shards_dir = f"{root}/shards"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(shards_dir)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        token_offset = 0
        documents = (
            document
            for batch in batches
            for document in zip(
                batch["doc_id"].to_pylist(), encoder(batch["text"]), strict=True
            )
        )
        for shard_index, shard in enumerate(
            map(Shard.of, _batch_by_token_count(documents, shard_tokens))
        ):
            file_name, content = (
                f"{partition_id:06}-{shard_index:05}-{attempt_id}.rpr",
                shard.to_bytes(),
            )
            with filesystem.open_output_stream(f"{path}/{file_name}") as file:
                file.write(content)
            first_id, last_id = (
                shard.doc_ids[[0, -1]] if len(shard.doc_ids) else (None, None)
            )
            stats = (
                len(shard.starts) - 1,
                token_offset,
                len(shard.grammar),
                len(content),
            )
            yield pa.record_batch(
                [[v] for v in (file_name, partition_id, first_id, last_id, *stats)],
                _WRITTEN_SHARD_SCHEMA,
            )
            token_offset += len(shard.grammar)

    sort_keys = [F.asc_nulls_last("doc_id"), F.col("row_key")]
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        written_shards = sorted_docs.mapInArrow(
            write_partition, from_arrow_schema(_WRITTEN_SHARD_SCHEMA)
        )
        manifest = to_global_offset(
            materialize(written_shards, "shards", scratch_dir),
            "start",
            F.col("n_tokens"),
        )
        return write_table(manifest, f"{root}/manifest")


def read_corpus(
    spark: SparkSession, corpus_dir: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``doc_id_range`` is an inclusive ``(min, max)`` filter. Shards outside the range are pruned,
    and only matching documents are decoded.
    """
    root = SharedPath(spark, corpus_dir)
    shards_dir = f"{root}/shards"
    manifest = spark.read.parquet(f"{root}/manifest")
    if doc_id_range:
        min_id, max_id = doc_id_range
        manifest = manifest.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(shards_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file_name']}") as file:
                shard = Shard.from_buffer(file.read())
            yield from _decode_documents(shard, entry["start"], doc_id_range)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = manifest.select("file_name", "start").repartition(
        n_partitions, "file_name"
    )
    return entries.mapInArrow(read_shards, from_arrow_schema(_DOCUMENT_SCHEMA))


def _batch_by_token_count(
    documents: Iterable[tuple[int | None, bytes]], target_tokens: int
) -> Iterator[list]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document[1]) // ID_BYTES
        if n_tokens >= target_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _decode_documents(
    shard: Shard, shard_start: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    batch_start, end = 0, len(shard.starts) - 1
    null_ids = pa.nulls(end - len(shard.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
    if doc_id_range:
        batch_start = np.searchsorted(shard.doc_ids, doc_id_range[0])
        end = np.searchsorted(shard.doc_ids, doc_id_range[1], side="right")
    while batch_start < end:
        batch_end = min(
            np.searchsorted(
                shard.starts, shard.starts[batch_start] + _DECODE_BATCH_TOKENS
            ),
            end,
        )
        offsets = shard.starts[batch_start : batch_end + 1]
        token_ids = shard.grammar.decode(offsets[0], offsets[-1])
        documents = [
            part.tobytes() for part in np.split(token_ids, offsets[1:-1] - offsets[0])
        ]
        columns = [
            doc_ids[batch_start:batch_end],
            shard_start + offsets[:-1],
            np.diff(offsets),
            documents,
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)
        batch_start = batch_end
