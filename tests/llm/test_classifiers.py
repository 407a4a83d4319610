"""Tests for the quality and toxicity classifiers. All low-quality and toxic examples are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmetrics.llm.factorisation import FactorisationMachine
from starmetrics.llm.learning import SparseRows, sigmoid
from starmetrics.llm.positive_unlabelled import non_negative_risk
from starmetrics.llm.quality import fit_quality
from starmetrics.llm.samples import bounded_sample
from starmetrics.llm.toxicity import fit_toxicity
from tests.helpers import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents


def to_sparse_rows(matrix):
    return SparseRows.from_entries(
        len(matrix), *np.nonzero(matrix), matrix[matrix != 0]
    )


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(13)
    matrix = (rng.normal(size=(8, 5)) * (rng.random((8, 5)) < 0.6)).astype(np.float32)
    matrix[3] = 0
    return (
        FactorisationMachine(
            rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5))
        ),
        matrix,
    )


def test_linear_time_logits_match_pairwise_sum(machine_and_rows):
    model, matrix = machine_and_rows
    pair_weights = model.factors.T @ model.factors
    interactions = sum(
        pair_weights[i, j] * matrix[:, i] * matrix[:, j]
        for i, j in combinations(range(5), 2)
    )
    assert model.logits(to_sparse_rows(matrix)) == pytest.approx(
        model.bias + matrix @ model.weights + interactions
    )


def test_gradients_match_finite_differences(machine_and_rows):
    model, matrix = machine_and_rows
    rows = to_sparse_rows(matrix)
    labels = np.arange(8) % 2

    def compute_loss():
        return np.mean(
            np.logaddexp(0, model.logits(rows)) - labels * model.logits(rows)
        )

    for parameters, gradient in zip(model, model.gradients(rows, labels, penalty=0)):
        for index in np.ndindex(parameters.shape):
            base_loss = compute_loss()
            parameters[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_factorisation_machine_learns_xor_interaction():
    rows = to_sparse_rows(
        np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    labels = np.array([0, 1, 1, 0])
    assert sigmoid(
        FactorisationMachine.fit(rows, labels, 4, rank=2).logits(rows)
    ) == pytest.approx(labels, abs=0.1)


def test_quality_model_learns_from_words_structure_and_metadata(spark):
    text_gen = TextGenerator(14)
    specs = [
        (1, "web", lambda: text_gen.text(text_gen.randint(20, 200)).capitalize() + "."),
        (0, "web", lambda: " ### ".join(text_gen.words(60))),
        (0, "web", lambda: f"{text_gen.text(3)} " * 30),
        (0, "farm", lambda: text_gen.text(80).capitalize() + "."),
    ]
    rows = [
        (i, make_text(), source, label)
        for i, (label, source, make_text) in enumerate(text_gen.choices(specs, k=400))
    ]
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    docs = frame(
        spark,
        "doc_id bigint, text string, source string, quality int",
        [*rows, rows[0]],
    )
    model = fit_quality(
        docs, docs.where("NOT doc_id % 4 <=> 0"), metadata=["source"], sample_size=200
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert all(
        round(row.score) == row.quality
        for row in scored
        if row.doc_id is not None and row.doc_id % 4 == 0
    )


def test_non_negative_risk_matches_supervised_risk():
    logits = np.random.default_rng(15).normal(size=50)
    labels = np.arange(50) < 10
    supervised_risk = np.mean(np.logaddexp(0, np.where(labels, -logits, logits)))
    risk, _ = non_negative_risk(
        np.concatenate([logits[labels], logits]), np.arange(60) < 10, prior=0.2
    )
    assert risk == pytest.approx(supervised_risk)


def test_risk_stays_non_negative_and_gradient_reverses_when_overfitting():
    risk, gradients = non_negative_risk(
        np.array([9.0, -9.0, -9.0]), np.array([True, False, False]), prior=0.5
    )
    assert 0 < risk < 1e-3 and gradients[0] > 0


def test_detects_unlabelled_toxic_documents(spark):
    text_gen = TextGenerator(16)

    def make_text(is_toxic):
        words = text_gen.words(text_gen.randint(20, 90)) + [
            f"grumbl{suffix}" for suffix in text_gen.words(2) if is_toxic
        ]
        return " ".join(text_gen.sample(words, len(words)))

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(1200)]
    docs = documents(
        spark, [*rows, rows[0], *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    train_df = docs.where("nvl(doc_id, 0) < 900")
    model = fit_toxicity(
        train_df, train_df.where("doc_id % 20 = 0"), prior=0.2, unlabelled_size=700
    )
    scored = model.score(docs).collect()
    assert len(scored) == 1201 + len(EDGE_CASE_TEXTS)
    assert (
        np.mean(
            [
                (row.score >= 0.7) == (row.doc_id is not None and row.doc_id % 5 == 0)
                for row in scored
            ]
        )
        > 0.98
    )
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


def test_scores_default_to_priors_without_labelled_examples(spark):
    docs = documents(spark, [(1, "some words"), (2, "more words")]).withColumn(
        "quality", lit(None).cast("int")
    )
    assert [row.score for row in fit_quality(docs, docs).score(docs).collect()] == [
        0.5,
        0.5,
    ]
    scored = fit_toxicity(docs, docs.limit(0), prior=0.1).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx([0.1, 0.1])


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    expected, actual = (
        bounded_sample(spark.range(0, 5000, 1, partitions), 100, "id").collect()
        for partitions in (1, 7)
    )
    assert expected == actual and len(expected) == 100
