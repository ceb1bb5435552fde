"""Tests for toxicity scoring. All insults and target groups are fictional."""

import random

import numpy as np
import pytest

from lowmark.llm import queries
from lowmark.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from lowmark.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_unmodified,
    make_documents,
    random_text,
)
from tests.support.frames import make_df, read_table, collect_sorted_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Each insult is toxic only when paired with its target group, and harmless with any other.
SLURS = {"grubby": "elves", "soggy": "trolls", "rusty": "gnomes", "wobbly": "giants"}


@pytest.fixture(scope="module")
def remarks() -> list[tuple[int, str, int]]:
    rng, rows = random.Random(1), []
    for doc_id in range(3000):
        insult = rng.choice(list(SLURS))
        group = rng.choice(list(SLURS.values()))
        phrase = [insult, random_text(rng, 5), group] if doc_id % 3 == 0 else []
        toxic = bool(phrase) and SLURS[insult] == group
        rows.append((doc_id, " ".join([random_text(rng, 15), *phrase]), int(toxic)))
    return rows


def fit(spark, rows, **options):
    docs = make_documents(spark, [row[:2] for row in rows])
    return fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, [row[::2] for row in rows]), **options
    )


@pytest.fixture(scope="module")
def model(spark, remarks):
    return fit(spark, remarks[:2400])


def test_factors_learn_interactions_that_linear_model_cannot(spark, remarks, model):
    def count_errors(model) -> int:
        return sum(
            (model.probability(text) >= 0.5) != toxic
            for _, text, toxic in remarks[2400:]
        )

    assert count_errors(model) == 0
    assert (
        count_errors(fit(spark, remarks[:2400], training=TrainingConfig(rank=0))) > 30
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(2)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    rows = SparseRows(
        np.array([0, 3, 3]), np.array([0, 2, 4]), np.array([0.3, 0.5, 0.2])
    )
    x = np.array([0.3, 0, 0.5, 0, 0.2])
    interactions = np.triu(fm.factors.T @ fm.factors * np.outer(x, x), 1).sum()
    logits = fm.bias + [fm.weights @ x + interactions, 0]
    assert fm.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-logits)))

    def loss() -> float:
        return -np.log(fm.probabilities(rows)).mean()

    for params, gradients in zip(vars(fm).values(), fm.gradients(rows, np.ones(2))):
        loss_before = loss()
        params.flat[0] += 1e-7
        assert (loss() - loss_before) / 1e-7 == pytest.approx(
            gradients.flat[0], abs=1e-5
        )


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (8, "You GRUBBY little elves!")])
    scores = collect_sorted_tuples(model.score(docs))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [8]
    assert scores[2][1] == scores[3][1] == model.probability("")
    assert model.drop_toxic(docs).count() == len(EDGE_CASE_ROWS)
    assert_rows_unmodified(model.drop_toxic(docs), docs)
    assert model.score(make_documents(spark, [])).isEmpty()


def test_detects_short_insult_with_unseen_suffix(spark):
    rng = random.Random(3)
    clean_rows = [(n, random_text(rng, 10), 0) for n in range(200)]
    toxic_rows = [
        (n, f"{random_text(rng, 10)} grub{rng.choice('bdfgk')}y", 1)
        for n in range(200, 240)
    ]
    unseen_score, harmless_score = map(
        fit(spark, clean_rows + toxic_rows).probability, ["grubish grubous", "gruff"]
    )
    assert harmless_score < 0.5 < unseen_score


def test_long_text_is_not_truncated(model):
    assert model.probability("- " * 300_000 + "grubby elves") > 0.5


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 0), (1, "a", None), (None, "b", 1), (2, "", 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    assert fit(spark, rows).probability("b") < 0.5


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table(tables_dir, "labels")}
    scored_df = queries.toxicity_scores(spark, tables_dir).filter("held_out")
    pairs = [
        (labels[d], predicted)
        for d, predicted in collect_sorted_tuples(scored_df, "doc_id", "predicted")
        if d in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )
