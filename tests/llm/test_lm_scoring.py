"""Test language model scoring: exact counts, normalised probabilities and improvement on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from leadline.llm import queries
from leadline.llm.lm_scoring import (
    BROADCAST_WORDS,
    TrainingConfig,
    score_texts,
    train_language_model,
)
from leadline.llm.log_bilinear import LogBilinearModel
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    Doc,
    make_df,
    make_edge_case_docs,
    generate_text,
    split_words,
    write_corpus,
)

END_TOKEN = "end of text"


def test_base_scores_are_exact_with_broadcast_or_joined_counts(
    spark, set_conf, tmp_path
):
    rng = random.Random(1)
    docs = [
        Doc(n, generate_text(rng, 80, rng.choice(list(SYLLABLES))).title())
        for n in range(200)
    ] + make_edge_case_docs()
    tokenized_docs = [[*split_words(doc.text, lower=True), END_TOKEN] for doc in docs]
    held_out_mask = [
        doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 10 == 0
        for doc in docs
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    base_scores = [
        math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        for tokens in tokenized_docs
    ]
    expected = [
        (
            doc.doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )
        for doc, is_held_out, tokens, score in zip(
            docs, held_out_mask, tokenized_docs, base_scores
        )
    ]

    folder = write_corpus(spark, tmp_path, documents=docs)
    broadcast_rows = collect_rows(queries.text_scores(spark, folder))
    assert_same_rows([row[:6] for row in broadcast_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in broadcast_rows)
    set_conf(BROADCAST_WORDS.key, 50)
    assert_same_rows(collect_rows(queries.text_scores(spark, folder)), broadcast_rows)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(2)
    slots = [
        [f"{prefix}{i}" for i in range(6)]
        for prefix in ("who", "does", "what", "where")
    ]
    texts = [" ".join(rng.choice(slot) for slot in slots * 20) for _ in range(3020)]
    model = train_language_model(
        make_df(spark, [Doc(n, text) for n, text in enumerate(texts[20:])])
    )
    eval_docs = [Doc(n, text) for n, text in enumerate(texts[:20])]
    eval_docs += [
        Doc(20 + n, " ".join(rng.sample(text.split(), 80))) for n, text, *_ in eval_docs
    ]
    scored_df = score_texts(make_df(spark, eval_docs), model).orderBy("doc_id")
    base_scores, scores = np.array(collect_rows(scored_df, "base_score", "score")).T
    assert base_scores[:20] == pytest.approx(base_scores[20:])
    assert all(scores[:20] > 0.7 * base_scores[:20]) and all(
        scores[20:] < base_scores[20:]
    )


def test_first_token_probabilities_sum_to_one(spark):
    training_words = [
        "one",
        "done",
        "gone",
        "cat",
        "hat",
        "x",
        "aa",
        "aa",
        "aa",
        "bb",
        "bb",
    ]
    docs_df = make_df(spark, [Doc(n, " ".join(training_words)) for n in range(5)])
    model = train_language_model(docs_df, TrainingConfig(own_words=2, endings=2))
    # Give all contexts the same features so the end-of-text probability after a word can be divided out.
    model.network.parameters[: len(model.network.noise) * model.network.dimensions] = (
        0.3
    )
    one_oov_word_per_suffix = ["none", "that", "other"]
    words = ["", *set(training_words), *one_oov_word_per_suffix]
    scored_df = score_texts(
        make_df(spark, [Doc(n, word) for n, word in enumerate(words)]), model
    )
    probs = 10 ** np.array(sorted(collect_rows(scored_df, "doc_id", "score")))[:, 1]
    assert probs[0] + probs[1:].sum() / probs[0] == pytest.approx(1, abs=1e-5)


def test_network_probabilities_sum_to_one_for_each_context():
    network = LogBilinearModel.untrained(
        np.full(300, 1 / 300), context=2, dimensions=4, seed=0
    )
    network = network.with_parameters(network.parameters * 30)
    for context in ([0, 1], [299, 7]):
        probs = np.exp(
            network.log_probabilities(np.tile(context, (300, 1)), np.arange(300))
        )
        assert probs.sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences_of_nce_loss():
    noise = np.array([0.4, 0.3, 0.2, 0.1])
    network = LogBilinearModel(
        np.random.default_rng(0).normal(size=46), noise, context=2, dimensions=3
    )
    contexts = np.array([[0, 1], [1, 1], [3, 0]])
    symbols = np.array([2, 2, 0])
    noise_samples = np.array([1, 1, 2])

    def compute_nce_loss(parameters: np.ndarray) -> float:
        features, positions, targets = np.split(parameters[:-4].reshape(-1, 3), [4, 10])
        weights = np.exp(
            features[contexts].reshape(3, 6) @ positions @ targets.T + parameters[-4:]
        )
        p_data = weights / (weights + len(noise_samples) * noise)
        return (
            -np.log(p_data[range(3), symbols]).sum()
            - np.log(1 - p_data[:, noise_samples]).sum()
        )

    loss_diffs = [
        compute_nce_loss(network.parameters + step)
        - compute_nce_loss(network.parameters - step)
        for step in 1e-5 * np.eye(46)
    ]
    assert network.gradient(contexts, symbols, noise_samples) == pytest.approx(
        np.array(loss_diffs) / 2e-5, abs=1e-4
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_df(spark, []))
    assert score_texts(make_df(spark, []), model).isEmpty()
    [row] = score_texts(make_df(spark, [Doc(1, "two words")]), model).collect()
    assert row[:5] == pytest.approx((1, 3, 0, 0, 0.0)) and row.score < 0
