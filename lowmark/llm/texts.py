"""Helpers for processing texts inside tasks, slicing large ones to limit memory use."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

SLICE_CHARS = 1 << 18
_TEXTS_PER_BATCH = 256
_WHITESPACE_PATTERN = re.compile(r"\s", re.ASCII)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With whole documents, the JVM and every Python worker would
    each retain buffers of hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def iter_text_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Yield consecutive slices of about ``size`` characters, splitting only at whitespace."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    texts = texts.cast(pa.large_binary())
    for offset in range(0, len(texts), _TEXTS_PER_BATCH):
        for text in texts.slice(offset, _TEXTS_PER_BATCH).to_numpy(
            zero_copy_only=False
        ):
            yield (text or b"").decode(errors="replace")


def hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each term that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, terms)), np.uint64)


def apply_text_udf(
    func: Callable[[str], object], return_type: pa.DataType, text_col: Column | str
) -> Column:
    """Apply ``func`` to each value of a text column using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, iter_texts(texts)), return_type)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, from_arrow_type(return_type))(text_col)
