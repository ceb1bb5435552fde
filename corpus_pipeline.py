"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the label and benchmark
tables. All stages except the last filter rows and preserve the schema. Null and empty texts
normalize to the same value, so only one of them is kept; duplicate rows are reduced to one copy.
Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from lowmark.llm.decontamination import BenchmarkIndex
from lowmark.llm.digest_index import DigestIndex
from lowmark.llm.queries import build_packing_plan, read_table, train_toxicity_model
from lowmark.llm.simhash import drop_near_duplicates
from lowmark.sources.workspace import materialize, new_workspace_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those it classifies as toxic."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, if at all, keeping the smallest id."""
    return DigestIndex(
        spark, new_workspace_path(spark, "digest-index")
    ).drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles."""
    return BenchmarkIndex(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables_dir, output_dir = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), tables_dir).write.parquet(output_dir)
