"""End-to-end pipeline tests and checks against reference SQL. The toxic word is fictional."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lowmark.llm import queries
from lowmark.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_unmodified,
    make_documents,
    random_text,
)
from tests.support.frames import make_arrow_table, collect_sorted_tuples

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}


def write_tables(output_dir, docs, labels, items) -> str:
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, docs),
        "labels": make_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": make_arrow_table({"item_id": "bigint", "text": "string"}, items),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(doc_id, random_text(rng, 80)) for doc_id in range(100, 300)]
    toxic_rows = [
        (doc_id, random_text(rng, 80) + " snarfle") for doc_id in range(300, 340)
    ]
    benchmark_text = random_text(rng, 20)
    injected_rows = [
        (400, clean_rows[0][1].replace(" ", "\n")),
        (401, clean_rows[1][1].upper()),
        (402, f"{random_text(rng, 900)} {benchmark_text} {random_text(rng, 900)}"),
    ]
    rows = [*EDGE_CASE_ROWS, *clean_rows, *toxic_rows, *injected_rows]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 330)]
    dataset_dir = write_tables(tmp_path, rows, labels, [(1, benchmark_text)])

    docs_df, removed_ids = make_documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, dataset_dir), name)
        assert_rows_unmodified(filtered_df, docs_df)
        removed_ids[name], docs_df = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                docs_df.exceptAll(filtered_df), "doc_id"
            )
        ], filtered_df
    assert removed_ids == {
        "toxicity": list(range(300, 340)),
        "exact_dedup": [None, 2, 5, 400],
        "near_dedup": [3, 401],
        "decontamination": [402],
    }
    packed_df = corpus_pipeline.packing(spark, docs_df, dataset_dir)
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_tables_return_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_root, query):
    dataset_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(dataset_dir / f"{name}.parquet")).create_view(
                name
            )
        expected = connection.sql(queries.get_reference_sql(query.__name__)).fetchall()
    assert collect_sorted_tuples(query(spark, str(dataset_dir))) == sorted(expected)
