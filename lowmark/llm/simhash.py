"""Near-duplicate detection using SimHash over word shingles (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lowmark.llm.frames import (
    ROW_KEY,
    filter_kept_rows,
    select_keyed_texts,
    numbered,
    dedup_priority,
    join_duplicate_groups,
)
from lowmark.llm.pivot_search import CELL_SIZE, hamming_components
from lowmark.llm.texts import apply_text_udf, iter_text_slices
from lowmark.operators.skew import lookup
from lowmark.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest id. Exactly one row per component is kept, even if that row is
    duplicated; null ids rank last. Fingerprints are deduplicated before the search, so a group of
    exact copies costs no more than one document.

    Null and blank texts have fingerprint zero and are linked like any other. Empty input gives
    empty output.
    """
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64(), "text"
    )
    hashed_docs = numbered(
        select_keyed_texts(docs).select(*ROW_KEY, simhash.alias("fingerprint")),
        "simhashes",
    )
    fingerprint_groups = hashed_docs.groupBy("fingerprint").agg(
        F.count("*").alias("group_size"), F.min(dedup_priority()).alias("senior")
    )
    fingerprint_groups = materialize(fingerprint_groups, "fingerprints")

    roots = hamming_components(
        fingerprint_groups.select("fingerprint"), max_distance, cell_size
    )
    with_roots = lookup(fingerprint_groups, roots, ["fingerprint"])
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "linked"
    )
    representatives = with_roots.groupBy("root").agg(F.min("senior").alias("keeper"))
    components = lookup(with_roots, representatives, ["root"]).select(
        "fingerprint", "keeper"
    )
    return join_duplicate_groups(
        hashed_docs, components, "fingerprint", fingerprint_groups
    ).select(
        *ROW_KEY,
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper.row_no") == F.col("row_no")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, preserving all columns."""
    return filter_kept_rows(docs, near_duplicates(docs, shingle_words, max_distance))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Lowercasing and
    whitespace splitting are ASCII-only. Repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words returns zero.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for text_slice in iter_text_slices(text):
        words += text_slice.encode().lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = b"".join(map(xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int64)
        n_shingles += len(bits)
        del words[: len(bits)]
    if words and not n_shingles:
        return int.from_bytes(xxh64_digest(b" ".join(words), _SEED), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
