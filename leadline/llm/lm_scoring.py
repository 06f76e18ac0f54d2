"""Text scoring with a neural language model trained on the corpus itself.

A text is tokenized into its ASCII-lowercased words, followed by an end token. The vocabulary covers
all training texts, so token probabilities are factored by class (Goodman, 2001):

    P(token | context) = P(symbol | context) * P(token | symbol)

The most frequent words and the end token have dedicated symbols; other words map to a suffix class.
The first factor is a log-bilinear model. The second uses the smoothed counts of all training words,
with an extra pseudocount in each suffix class for out-of-vocabulary words. Both factors sum to 1.

Every training token is counted and trained on exactly once. Training runs in a few steps: in each,
every task trains on its partition of the documents and Spark averages the parameters. Only the counts
of frequent words are broadcast; rare word counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from leadline.llm.arrays import (
    distinct,
    find,
    list_array,
    concat_ranges,
    group_sums,
    preaggregate_counts,
)
from leadline.llm.log_bilinear import LogBilinearModel, Trainer
from leadline.llm.text import (
    WordSpans,
    iter_chunks,
    select_id_and_text,
    with_computed_columns,
)
from leadline.operators.tuning import Option
from leadline.sources.workspace import Workspace

SMOOTHING = 0.1
"""Pseudocount added to every token's count (additive smoothing)."""

BROADCAST_WORDS = Option("spark.leadline.llm.broadcastWords", 4_000_000)
"""With value N, words that make up at least 1/N of the training tokens are broadcast. At most N words qualify."""

_END_TOKEN = 0
_NUM_SUFFIXES = 1 << 16
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, rare array<long>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    own_words: int = 255
    endings: int = 255
    context: int = 4
    dimensions: int = 16
    noise_samples: int = 32
    batch: int = 512
    rate: float = 0.1
    averagings: int = 4
    seed: int = 0


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: `codes` index the distinct `words` and their two-byte suffixes, `endings`."""

    words: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Tokenize the texts and append the end token to each."""
        spans = WordSpans.of(pc.ascii_lower(texts))
        words_per_text = spans.per_text()
        last_offsets = spans.starts + spans.lengths - 1
        penultimate_bytes = np.where(
            spans.lengths > 1, spans.data[last_offsets - 1], 0
        ).astype(np.int32)
        text_ends = np.cumsum(words_per_text)
        words, codes = distinct(
            np.insert(spans.hashes().view(np.int64), text_ends, _END_TOKEN)
        )
        suffixes = np.empty(len(words), np.int32)
        suffixes[codes] = np.insert(
            penultimate_bytes << 8 | spans.data[last_offsets], text_ends, 0
        )
        return cls(words, suffixes, codes, words_per_text + 1)


@dataclass(frozen=True)
class SymbolTable:
    """The network's output symbols: one for each of the sorted `own_words`, then the suffix classes."""

    own_words: np.ndarray
    of_ending: np.ndarray
    masses: np.ndarray
    """Smoothed training token count for each symbol."""

    def of(self, tokens: TokenBatch) -> np.ndarray:
        """Map each token to its symbol."""
        word_symbols = find(self.own_words, tokens.words)
        return np.where(
            word_symbols >= 0, word_symbols, self.of_ending[tokens.endings]
        )[tokens.codes]

    def contexts(
        self, symbols: np.ndarray, tokens_per_text: np.ndarray, context_size: int
    ) -> np.ndarray:
        """Return the context window preceding each symbol, padding the start of a text with the end symbol."""
        positions = concat_ranges(0, tokens_per_text)
        end_symbol = np.searchsorted(self.own_words, _END_TOKEN)
        lagged_symbols = [
            np.where(positions >= lag, np.roll(symbols, lag), end_symbol)
            for lag in range(1, context_size + 1)
        ]
        return np.column_stack(lagged_symbols)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary table, which holds each training `word` and its `count`."""

    network: LogBilinearModel
    symbols: SymbolTable
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on every token of every row. Empty input produces an approximately uniform model."""
    texts = select_id_and_text(docs)
    token_counts = texts.select("text").mapInArrow(
        _count_tokens, "word long, ending int, count long"
    )
    token_counts = token_counts.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    workspace = Workspace(docs.sparkSession, "language-model")
    vocabulary, metrics = workspace.save(
        "vocabulary", token_counts, tokens=F.sum("count")
    )
    symbols = _build_symbol_table(vocabulary, training)
    noise_probs = symbols.masses / symbols.masses.sum()
    network = LogBilinearModel.untrained(
        noise_probs, training.context, training.dimensions, training.seed
    )

    for step in range(training.averagings):
        shard = texts.where(
            pmod(xxhash64("doc_id"), training.averagings) == step
        ).select("text")
        train_partition = partial(_train_partition, network, symbols, training, step)
        averaged_parameters = (
            shard.mapInArrow(train_partition, "examples long, parameters array<float>")
            .select("examples", posexplode("parameters"))
            .groupBy("pos")
            .agg(expr("sum(examples * double(col)) / sum(examples) as value"))
            .toArrow()
        )
        if averaged_parameters.num_rows:
            network = network.with_parameters(
                averaged_parameters.sort_by("pos")["value"].to_numpy()
            )
    return LanguageModel(
        network, symbols, vocabulary, metrics["tokens"] or 0, metrics["row_count"]
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each `doc_id` with `score`, the log10 probability of its full text under the model.

    Also returns `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `perplexity` and
    `base_score`, the log10 probability under a smoothed unigram model.

    A null or empty text consists of just the end token. Texts are never truncated. Each row is scored
    independently, including duplicates and rows with a null `doc_id`. Other columns are ignored, and
    empty input produces an empty result.
    """
    is_frequent = col("count") >= model.train_tokens / max(BROADCAST_WORDS.of(docs), 1)
    is_frequent |= col("word").isin(model.symbols.own_words.tolist())
    frequent_counts = (
        model.vocabulary.where(is_frequent)
        .select("word", "count")
        .toArrow()
        .sort_by("word")
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_counts.columns]
    )
    network, symbols = model.network, model.symbols
    scored = with_computed_columns(
        select_id_and_text(docs),
        lambda text: _score_chunk(text, network, symbols, *broadcast_counts.value),
        _SCORE_SCHEMA,
    )
    scored = scored.drop("text").withColumn("row", monotonically_increasing_id())
    scored = Workspace(docs.sparkSession, "text-scores").save("scored", scored).rows

    # Words that were not broadcast were scored as out-of-vocabulary. Correct the score for those with a count.
    corrections = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.vocabulary.where(~is_frequent), "word")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    score = col("score") + col("gain")
    return (
        scored.join(corrections, "row", "left")
        .fillna(0, ["found", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("found")).alias("n_known"),
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") + col("gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_batches = (TokenBatch.of(chunk["text"]) for chunk in iter_chunks(batches))
    return preaggregate_counts(
        pa.record_batch(
            {
                "word": tokens.words,
                "ending": tokens.endings,
                "count": np.bincount(tokens.codes),
            }
        )
        for tokens in token_batches
    )


def _build_symbol_table(vocabulary: DataFrame, training: TrainingConfig) -> SymbolTable:
    ranked_words = vocabulary.select("word", "count").orderBy(
        col("word") != _END_TOKEN, desc("count"), "word"
    )
    top_words = dict(
        sorted(
            ({_END_TOKEN: 0} | dict(ranked_words.take(training.own_words + 1))).items()
        )
    )
    other_words = vocabulary.where(~col("word").isin(list(top_words)))
    # Safe to collect: there is at most one row per two-byte suffix.
    suffix_counts = (
        other_words.groupBy("ending")
        .agg(F.sum("count") + SMOOTHING * count("*"))
        .collect()
    )
    suffix_counts.sort(key=lambda row: (-row[1], row[0]))
    top_suffixes = dict(suffix_counts[: training.endings])
    other_suffixes = dict(suffix_counts[training.endings :])

    suffix_to_symbol = np.full(
        _NUM_SUFFIXES, len(top_words) + len(top_suffixes), np.int32
    )
    suffix_to_symbol[list(top_suffixes)] = len(top_words) + np.arange(len(top_suffixes))
    symbol_counts = (
        np.array(
            [*top_words.values(), *top_suffixes.values(), sum(other_suffixes.values())]
        )
        + SMOOTHING
    )
    return SymbolTable(
        np.array(list(top_words), np.int64), suffix_to_symbol, symbol_counts
    )


def _train_partition(
    network: LogBilinearModel,
    symbols: SymbolTable,
    training: TrainingConfig,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seed = [training.seed, step, TaskContext.get().partitionId()]
    learning_rate = training.rate / math.sqrt(1 + step)
    trainer = Trainer(
        network, learning_rate, training.batch, training.noise_samples, seed
    )
    for chunk in iter_chunks(batches):
        tokens = TokenBatch.of(chunk["text"])
        symbol_ids = symbols.of(tokens)
        trainer.learn(
            symbols.contexts(symbol_ids, tokens.per_text, network.context), symbol_ids
        )
    if trainer.examples:
        yield pa.record_batch(
            {"examples": [trainer.examples], "parameters": [trainer.model.parameters]}
        )


def _score_chunk(
    texts: pa.Array,
    network: LogBilinearModel,
    symbols: SymbolTable,
    frequent_words: np.ndarray,
    frequent_counts: np.ndarray,
) -> list:
    tokens = TokenBatch.of(texts)
    indices = find(frequent_words, tokens.words)
    word_counts = np.zeros(len(indices), np.int64)
    word_counts[indices >= 0] = frequent_counts[indices[indices >= 0]]
    is_rare = (word_counts == 0)[tokens.codes]
    log_counts = np.log10(word_counts + SMOOTHING)[tokens.codes]

    symbol_ids = symbols.of(tokens)
    contexts = symbols.contexts(symbol_ids, tokens.per_text, network.context)
    symbol_log_probs = network.log_probabilities(contexts, symbol_ids) / math.log(10)
    in_class_log_probs = np.where(
        symbol_ids < len(symbols.own_words),
        0.0,
        log_counts - np.log10(symbols.masses)[symbol_ids],
    )
    n_rare = group_sums(is_rare.astype(np.int64), tokens.per_text)
    return [
        tokens.per_text,
        tokens.per_text - n_rare,
        group_sums(log_counts, tokens.per_text),
        group_sums(symbol_log_probs + in_class_log_probs, tokens.per_text),
        list_array(tokens.words[tokens.codes[is_rare]], n_rare),
    ]
