"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text), each stored as ``<name>.parquet``.
"""

import logging
import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowmark.llm.decontamination import BenchmarkIndex
from lowmark.llm.digest_index import DigestIndex
from lowmark.llm.importance import fit_importance_model, resample
from lowmark.llm.packing import split_into_pieces, pack_pieces
from lowmark.llm.pseudonyms import pseudonymize
from lowmark.llm.simhash import near_duplicates
from lowmark.llm.token_shards import read_corpus, write_corpus
from lowmark.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from lowmark.llm.toxicity import ToxicityModel, fit_toxicity_model
from lowmark.operators.skew import broadcast_if_small
from lowmark.sources.workspace import new_workspace_path

logger = logging.getLogger(__name__)

# Spark redacts config values from logs when the key contains "secret".
SECRET_KEY_CONF = "spark.lowmark.pseudonyms.secret"
_DEMO_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``, with all its columns."""
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of a query."""
    return (files("lowmark.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    train_labels = read_table(spark, tables_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, tables_dir, "documents"), train_labels)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(
        docs, DocumentEncoder(docs.sparkSession, tokenizer_path, end_id=0)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scores = train_toxicity_model(spark, tables_dir).score(
        read_table(spark, tables_dir, "documents")
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return components.select("doc_id", fingerprint_hex, "component_id", "kept")


def exact_duplicates(
    spark: SparkSession, tables_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate the documents through a digest index (new by default) and flag those kept."""
    index = DigestIndex(spark, index_dir or new_workspace_path(spark, "digest-index"))
    dedup_results = index.add(read_table(spark, tables_dir, "documents"))
    digest_hex = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest_hex)


def quality_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.8
) -> DataFrame:
    """Sample a fraction of the documents, weighted by similarity to those labelled high quality."""
    docs = read_table(spark, tables_dir, "documents")
    positive_labels = read_table(spark, tables_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out()
    )
    target_docs = docs.join(
        broadcast_if_small(positive_labels.select("doc_id")), "doc_id", "left_semi"
    )
    sampled = resample(
        docs,
        fit_importance_model(docs, target_docs),
        math.ceil(fraction * docs.count()),
    )
    return sampled.drop("row_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return build_packing_plan(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    index = BenchmarkIndex(read_table(spark, tables_dir, "benchmark"))
    return index.report(read_table(spark, tables_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key set in ``SECRET_KEY_CONF``."""
    key = spark.conf.get(SECRET_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_KEY_CONF
        )
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key.encode()).withColumn("n_replaced", F.size("spans"))


def token_corpus(
    spark: SparkSession, tables_dir: str, corpus_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token shards, then read them back and checksum the ids."""
    output_dir = corpus_dir or new_workspace_path(spark, "token-corpus")
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    write_corpus(read_table(spark, tables_dir, "documents"), encoder, output_dir)
    return (
        read_corpus(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
