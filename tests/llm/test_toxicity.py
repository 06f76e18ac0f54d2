"""Tests for positive-unlabelled learning on held-out texts. The toxic terms are made-up nonsense words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadline.llm import queries
from leadline.llm.toxicity import (
    ToxicityConfig,
    train_toxicity_model,
    risk_gradient,
    score_toxicity,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    make_df,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)

TOXIC_STEMS = ("blorg", "Snarf", "грумп")


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    """Return a corpus in which every seventh document contains a toxic word."""
    rng = random.Random(1)

    def make_toxic_word() -> str:
        return f" {rng.choice(TOXIC_STEMS)}{rng.choice(['', 's', 'ing', 'ish!'])} "

    return [
        Doc(
            n,
            generate_text(rng, 40)
            + (" " if n % 7 else make_toxic_word())
            + generate_text(rng, 40),
        )
        for n in range(2100)
    ]


def test_held_out_accuracy_with_one_third_of_documents_labelled(spark, tmp_path, docs):
    held_out_ids = {
        doc.doc_id for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 5 == 0
    }
    # Flip the labels of the held-out fold to check that they do not leak into training.
    labels = [
        (n, None, int((n % 7 == 0) != (n in held_out_ids))) for n in range(0, 2100, 3)
    ]
    labels += [(1, None, None), (None, 1, 1), (99_999, 1, 1)]
    folder = write_corpus(
        spark, tmp_path, documents=docs + make_edge_case_docs(), labels=labels
    )
    rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    expected = [(doc.doc_id, int(doc.doc_id % 7 == 0)) for doc in docs] + [
        (d.doc_id, 0) for d in make_edge_case_docs()
    ]
    assert_same_rows([(row[0], row[3]) for row in rows], expected)
    assert held_out_ids <= {row[0] for row in rows if row[1]}


def test_model_trained_on_capped_sample_detects_unseen_word_forms_at_end_of_long_text(
    spark, docs
):
    config = ToxicityConfig(max_examples=100, max_unlabelled=1000)
    model = train_toxicity_model(
        make_df(spark, docs[::14]), make_df(spark, docs), 1 / 7, config
    )
    long_text = generate_text(random.Random(2), 20_000)
    probabilities = model.chances(
        pa.array([long_text, f"{long_text} BLORGERS", "ГРУМПИК", ""])
    )
    assert (probabilities >= 0.5).tolist() == [False, True, True, False]


@pytest.mark.parametrize(("prior", "is_negative"), [(0.1, False), (0.9, True)])
def test_gradient_of_clean_text_risk_flips_sign_when_risk_is_negative(
    prior, is_negative
):
    margins = np.array([2.0, 1.0, -1.0, 0.5, -2.0])
    is_labelled = np.array([True, True, False, False, False])

    def compute_risks(logits: np.ndarray) -> tuple[float, float]:
        probabilities = 1 / (1 + np.exp(-logits))
        return (
            prior * (1 - probabilities[:2]).mean(),
            probabilities[2:].mean() - prior * probabilities[:2].mean(),
        )

    assert (compute_risks(margins)[1] < 0) == is_negative
    finite_diffs = [
        np.abs(compute_risks(margins + step)).sum()
        - np.abs(compute_risks(margins)).sum()
        for step in 1e-7 * np.eye(5)
    ]
    assert risk_gradient(margins, is_labelled, prior) == pytest.approx(
        np.array(finite_diffs) / 1e-7, abs=1e-6
    )


def test_scores_default_to_prior_without_positive_examples(spark, tmp_path):
    texts_df = make_df(spark, [Doc(1, "some words"), Doc(2, None)])
    model = train_toxicity_model(make_df(spark, []), texts_df, 0.25)
    assert_same_rows(
        collect_rows(score_toxicity(texts_df, model), "score", "predicted"),
        [(0.25, 0)] * 2,
    )
    assert queries.toxicity_scores(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()


def test_training_on_examples_without_words_predicts_non_toxic(spark):
    no_words_df = make_df(spark, [Doc(1, None), Doc(2, "!")])
    model = train_toxicity_model(no_words_df, no_words_df, 0.1)
    assert collect_rows(score_toxicity(no_words_df, model), "predicted") == [(0,), (0,)]
