"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that appear in
the document. A fixed-length MinHash signature cannot estimate it, because a short item is barely
represented in a long document's signature. So, as in LSH Ensemble (Zhu et al., 2016), sets are
partitioned by size in powers of two, and each partition's bounds determine its signature length.
A signature is a set's k smallest shingle hashes.

- An item's signature has one more value than the number of shingles a matching document may be
  missing, so at least one value appears in the document.
- If ``s`` shingles are shared with a document of at most ``u`` shingles, the smallest is absent
  from the document's signature with probability at most ``(1 - k / u) ** s``. For each pair of
  partitions, ``k`` is chosen to bound this by ``false_negative_rate``.

Candidate pairs whose signatures share a value are verified against the actual shingles, so there
are no false positives. The implementation uses only column expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowmark.llm.frames import ROW_KEY, join_on_row_key, select_keyed_texts, numbered
from lowmark.operators.skew import broadcast_if_small, lookup
from lowmark.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A shingle in more items than this is boilerplate, such as "which of the following is".
_MAX_SHINGLE_FREQUENCY = 16


class BenchmarkIndex:
    """MinHash signature index of benchmark items, given as rows of ``item_id`` and ``text``.

    Words are case-insensitive runs of letters and digits. A text shorter than one shingle is
    treated as a single shingle, so such an item matches only documents with exactly those words.
    Items and documents that are null or have no words match nothing. Items with the same words are
    deduplicated, keeping the smallest id.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        false_negative_rate: float = 1e-6,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._shingle_words = shingle_words
        items = (
            benchmark.groupBy(_words("text").alias("words"))
            .agg(F.min("item_id").alias("item_id"))
            .select("item_id", self._shingles().alias("item_shingles"))
            .withColumn("size", F.size("item_shingles"))
            .filter("size > 0")
            .withColumn("needed", F.ceil(F.col("size") * threshold - 1e-9))
        )
        self._items = numbered(items, "items").withColumnRenamed("row_no", "item")
        self._signatures = materialize(
            _build_item_signatures(self._items, false_negative_rate), "signatures"
        )

    def candidates(self, docs: DataFrame) -> DataFrame:
        """Return the (document, ``item``) pairs whose signatures share a value."""
        max_depth = self._signatures.agg(F.max("depth")).first()[0] or 0.0
        signature = F.slice(
            "hashes", 1, F.ceil(F.col("upper_size") * max_depth).cast("int")
        )
        return (
            select_keyed_texts(docs)
            .select(*ROW_KEY, _words("text").alias("words"))
            .select(*ROW_KEY, F.sort_array(self._distinct(F.xxhash64)).alias("hashes"))
            .withColumn("upper_size", _size_upper_bound(F.size("hashes")))
            .select(
                *ROW_KEY, "upper_size", F.posexplode(signature).alias("rank", "value")
            )
            .join(broadcast_if_small(self._signatures), "value")
            .filter(F.col("rank") < F.col("upper_size") * F.col("depth"))
            .select(*ROW_KEY, "item")
            .distinct()
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return (document, ``item_id``) pairs whose exact ``containment`` meets the threshold."""
        candidates = materialize(self.candidates(docs), "candidates")
        pair_cols = [*ROW_KEY, "item", "item_id", "size", "needed"]
        item_shingles = candidates.join(self._items, "item").select(
            *pair_cols, _explode_item_shingles()
        )
        doc_shingles = self._quoted_shingles(docs, candidates)
        shared = lookup(
            item_shingles,
            doc_shingles,
            doc_shingles.columns,
            "left_semi",
            match_nulls=True,
        )
        shared_counts = shared.groupBy(*pair_cols).agg(F.count("*").alias("shared"))
        return (
            materialize(shared_counts, "verified")
            .filter("shared >= needed")
            .select(
                *ROW_KEY,
                "item_id",
                (F.col("shared") / F.col("size")).alias("containment")
            )
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``contaminated`` flag, match count and highest-containment item.

        Ties are broken by smallest ``item_id``. Each row is evaluated on its own text, even when
        ids are null or duplicated. An empty benchmark flags no rows, and empty input gives empty
        output.
        """
        best_match_order = F.struct(-F.col("containment"), "item_id")
        match_stats = (
            self.matches(docs)
            .groupBy(*ROW_KEY)
            .agg(
                F.count("*").alias("n_items"),
                F.min_by("item_id", best_match_order).alias("item_id"),
                F.max("containment").alias("containment"),
            )
        )
        joined = lookup(
            select_keyed_texts(docs).select(*ROW_KEY),
            match_stats,
            ROW_KEY,
            match_nulls=True,
        )
        return joined.select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "containment",
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, preserving all columns."""
        return join_on_row_key(docs, self.matches(docs), "left_anti")

    def _quoted_shingles(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the shingles of candidate documents whose hashes occur in a candidate item.

        Each text is shingled once within its own partition, even if it contains a whole benchmark.
        """
        item_hashes = (
            self._items.join(candidates.select("item").distinct(), "item", "left_semi")
            .select(_explode_item_shingles())
            .select(F.xxhash64("shingle").alias("value"))
            .distinct()
        )
        return (
            select_keyed_texts(join_on_row_key(docs, candidates, "left_semi"))
            .select(*ROW_KEY, _words("text").alias("words"))
            .select(*ROW_KEY, F.explode(self._shingles()).alias("shingle"))
            .withColumn("value", F.xxhash64("shingle"))
            .transform(lookup, broadcast_if_small(item_hashes), ["value"], "left_semi")
            .drop("value")
            .distinct()
        )

    def _distinct(self, encode: Callable[[Column], Column]) -> Column:
        """Apply ``encode`` to each shingle of ``words`` and return the distinct results."""
        width = self._shingle_words

        def build_shingles(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - width + 1, F.lit(1))
            starts = F.slice(F.sequence(F.lit(1), last_start), 1, F.size(words))
            return F.array_distinct(
                F.transform(starts, lambda start: encode(F.slice(words, start, width)))
            )

        # Bind the words to a lambda variable so the text is tokenized only once, even if Catalyst
        # inlines the column.
        return F.transform(F.array("words"), build_shingles)[0]

    def _shingles(self) -> Column:
        return self._distinct(lambda words: F.array_join(words, " "))


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_item_shingles() -> Column:
    return F.explode("item_shingles").alias("shingle")


def _size_upper_bound(size: Column) -> Column:
    """Return the upper bound of the size partition that a set of this size belongs to.

    The result is non-nullable; otherwise Catalyst would shingle every text again for a null filter.
    """
    return F.coalesce(F.pow(2.0, F.ceil(F.log2(size))), F.lit(1.0))


def _build_item_signatures(items: DataFrame, false_negative_rate: float) -> DataFrame:
    """Build rows of ``item``, ``value`` and ``depth``, the fraction of document hashes to search.

    A boilerplate shingle would pair every document containing it with every item containing it, so
    it is added to a signature only when the item has too few other shingles. Items are partitioned
    by size and by the number of non-boilerplate shingles a match is guaranteed to share.
    """
    hashes = items.select("item", "size", "needed", _explode_item_shingles())
    hashes = hashes.withColumn("value", F.xxhash64(F.split("shingle", " "))).drop(
        "shingle"
    )
    boilerplate_flags = hashes.groupBy("value").agg(
        (F.count("*") > _MAX_SHINGLE_FREQUENCY).alias("crowded")
    )
    item_window = Window.partitionBy("item")
    min_overlap = F.greatest(
        F.col("needed") - F.count_if("crowded").over(item_window), F.lit(1)
    )
    ranked = lookup(hashes, boilerplate_flags, ["value"]).withColumns(
        {
            "rank": F.row_number().over(item_window.orderBy("crowded", "value")),
            "sure": min_overlap,
            "upper_size": _size_upper_bound(F.col("size")),
            "upper_sure": _size_upper_bound(min_overlap),
        }
    )
    signatures = ranked.filter("rank <= size - needed + 1")
    partition_key = ["upper_size", "upper_sure"]
    depths = signatures.groupBy(*partition_key).agg(
        (1 - F.pow(false_negative_rate, 1 / F.min("sure"))).alias("depth")
    )
    # Safe to broadcast: the keys are pairs of powers of two, so a few hundred rows at most.
    return signatures.join(F.broadcast(depths), partition_key).select(
        "item", "value", "depth"
    )
