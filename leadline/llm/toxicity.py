"""Train a toxicity classifier from positive and unlabelled (PU) examples.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The negative-class
risk is therefore the risk on unlabelled text minus the prior times the risk on the positives. A
flexible model would drive this estimate below zero by overfitting the positives, so its gradient is
reversed whenever it is negative (non-negative PU learning: Kiryo, Niu, du Plessis and Sugiyama, 2017).

The classifier is linear, with binary features for the presence of a word or word prefix. A single
insult therefore counts in a text of any length, including in word forms not seen during training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from leadline.llm.arrays import (
    distinct,
    find,
    list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    runs,
    preaggregate_counts,
)
from leadline.llm.text import (
    WordSpans,
    iter_chunks,
    text_or_empty,
    with_computed_columns,
)
from leadline.sources.workspace import Workspace

_STEM_LENGTHS = range(3, 13)
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class ToxicityConfig:
    """Size limits and hyperparameters for training."""

    max_examples: int = 20_000
    """Maximum number of distinct toxic texts to train on, sampled by hash."""
    max_unlabelled: int = 40_000
    """The same limit for unlabelled texts. Together with `max_features`, these bound training memory."""
    max_features: int = 1024
    """Maximum number of features; those most significantly overrepresented in the positives are kept."""
    min_evidence: float = 10.83
    """Minimum G statistic for a feature to be selected. The default corresponds to p = 0.001."""
    sparsity: float = 0.003
    """L1 penalty per weight, multiplied by the square root of the number of unlabelled texts."""
    dropout: float = 0.3
    """Fraction of a text's features dropped at each step, so that partial matches are also predictive."""
    steps: int = 400
    rate: float = 0.5
    bias_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted feature hashes, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns = _sparse_feature_indices(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns], len(texts))
        )


def train_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a classifier on the `text` of toxic examples and of a corpus whose toxic fraction is `prior`.

    Do not remove the positives from the corpus, or the prior no longer holds. Texts are deduplicated,
    and null is treated as empty. If either input is empty, the model scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    limits = {True: config.max_examples, False: config.max_unlabelled}
    combined = _sample_docs(positives, True, limits[True]).union(
        _sample_docs(unlabelled, False, limits[False])
    )
    with Workspace(positives.sparkSession, "toxicity") as workspace:
        sample, counts = workspace.save(
            "sample", combined, examples=count_if("confirmed")
        )
        sample_sizes = counts["examples"], counts["row_count"] - counts["examples"]
        if not all(sample_sizes):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        features = _select_features(sample, *sample_sizes, config)

        def vectorise(texts: pa.Array) -> list:
            rows, columns = _sparse_feature_indices(texts, features)
            return [
                list_array(
                    columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
                )
            ]

        table = (
            with_computed_columns(sample, vectorise, "columns array<int>")
            .drop("text")
            .toArrow()
            .sort_by("draw")
        )
    table = pa.concat_tables(
        table.filter(pc.field("confirmed") == label)[: limits[label]]
        for label in limits
    )
    columns = table["columns"].combine_chunks()
    coo_indices = group_indices(
        columns.value_lengths().to_numpy()
    ), columns.flatten().to_numpy().astype(np.int64)
    params = _minimise_risk(
        coo_indices, table["confirmed"].to_numpy(), len(features), prior, config
    )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score` >= 0.5), replacing any columns with those names.

    Only `text` is read, without truncation, so duplicate rows and nulls in other columns have no effect.
    A null or empty text scores the same as any text with no features. Empty input gives an empty result.
    """
    scored = with_computed_columns(
        docs, lambda texts: [model.chances(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each row's margin.

    Uses the sigmoid loss, which is bounded and therefore robust to a slightly misspecified prior.
    """
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    negative_weights = (
        np.where(is_positive, 0.0, 1 / (~is_positive).sum()) - positive_weights
    )
    probabilities = _sigmoid(margins)
    negative_risk = np.sum(negative_weights * probabilities)
    return (
        (np.copysign(1, negative_risk) * negative_weights - positive_weights)
        * probabilities
        * (1 - probabilities)
    )


def _minimise_risk(
    coo_indices: tuple[np.ndarray, ...],
    is_positive: np.ndarray,
    n_features: int,
    prior: float,
    config: ToxicityConfig,
) -> np.ndarray:
    """Return the fitted weights followed by the bias. Weights are non-negative, so padding cannot mask an insult.

    Uses Adam with a single step size shared by all weights, so a feature that explains many positives
    grows faster than one that only memorises a few.
    """
    rows, columns = coo_indices
    params = np.append(np.zeros(n_features), _logit(prior))
    l1_penalty = config.sparsity / np.sqrt((~is_positive).sum())
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    base_rates = np.append(np.full(n_features, config.rate), config.bias_rate)
    rng = np.random.default_rng(config.seed)
    for step in range(1, config.steps + 1):
        values = (rng.random(len(rows)) >= config.dropout) / (1 - config.dropout)
        margins = params[-1] + np.bincount(
            rows, values * params[columns], len(is_positive)
        )
        margin_gradient = risk_gradient(margins, is_positive, prior)
        gradient = np.append(
            np.bincount(columns, values * margin_gradient[rows], n_features)
            + l1_penalty,
            margin_gradient.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.append(
            np.full(n_features, second_moment[:-1].max(initial=0)), second_moment[-1]
        ) / (1 - 0.99**step)
        learning_rates = base_rates * (1 - step / (config.steps + 1))
        params -= (
            learning_rates * first_moment / (1 - 0.9**step) / (np.sqrt(scale) + 1e-12)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params


def _sample_docs(docs: DataFrame, is_positive: bool, sample_size: int) -> DataFrame:
    texts = docs.select(
        text_or_empty().alias("text"), lit(is_positive).alias("confirmed")
    )
    hashed = texts.withColumn("draw", pmod(xxhash64("text"), _HASH_RANGE) / _HASH_RANGE)
    return hashed.where(col("draw") * docs.count() < sample_size).distinct()


def _select_features(
    sample: DataFrame, n_positive: int, n_unlabelled: int, config: ToxicityConfig
) -> np.ndarray:
    """Select features that are significantly more frequent in positive than unlabelled texts, using a G-test.

    Otherwise, spurious features would each get a small weight, and these would add up in long clean texts.
    """
    counts = sample.mapInArrow(
        _count_features, "feature long, confirmed boolean, count long"
    )
    counts = counts.groupBy("feature").agg(
        expr("sum(if(confirmed, count, 0)) as toxic"), F.sum("count").alias("total")
    )
    toxic = col("toxic")
    total = col("total")
    positive_fraction = n_positive / (n_positive + n_unlabelled)
    observed_expected = (
        (toxic, total * positive_fraction),
        (total - toxic, total * (1 - positive_fraction)),
    )
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in observed_expected
    )
    significant = counts.where(
        (toxic > total * positive_fraction) & (g_statistic >= config.min_evidence)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        config.max_features
    )
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows, codes, features = _extract_features(chunk["text"])
        counts = np.bincount(
            2 * codes + chunk["confirmed"].to_numpy(zero_copy_only=False)[rows]
        )
        nonzero_bins = np.flatnonzero(counts)
        columns = {
            "feature": features[nonzero_bins // 2],
            "confirmed": nonzero_bins % 2 == 1,
            "count": counts[nonzero_bins],
        }
        return pa.record_batch(columns)

    return preaggregate_counts(map(count_chunk, iter_chunks(batches)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature code) pairs as two arrays, plus the feature hash for each code."""
    words = WordSpans.of(pc.utf8_lower(texts), _IS_WORD_BYTE)
    hashes, codes = distinct(words.hashes())
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    stem_counts = np.clip(
        words.lengths[word_indices] - _STEM_LENGTHS.start + 1, 0, len(_STEM_LENGTHS)
    )
    stem_hashes = words.span_hashes(
        np.repeat(words.starts[word_indices], stem_counts),
        concat_ranges(_STEM_LENGTHS.start, stem_counts),
    )
    # Invert whole-word hashes so that a word is a different feature from the same prefix of a longer word.
    features, feature_codes = distinct(
        np.insert(stem_hashes, np.cumsum(stem_counts), ~hashes).view(np.int64)
    )
    rows, codes = _deduplicate_pairs(group_indices(words.per_text()), codes)
    positions = concat_ranges(
        group_offsets(stem_counts + 1)[codes], stem_counts[codes] + 1
    )
    return (
        *_deduplicate_pairs(
            np.repeat(rows, stem_counts[codes] + 1), feature_codes[positions]
        ),
        features,
    )


def _deduplicate_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(rows << 32 | codes)
    packed_pairs = packed_pairs[runs(packed_pairs)[0]]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _sparse_feature_indices(
    texts: pa.Array, selected_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the text-by-selected-feature matrix."""
    rows, codes, features = _extract_features(texts)
    columns = find(selected_features, features)[codes]
    return rows[columns >= 0], columns[columns >= 0]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
