"""Queries that run each operator with its production settings on the full tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from leadline.llm.language_id import identify_languages, train_language_profiles
from leadline.llm.line_dedup import remove_repeated_lines
from leadline.llm.lm_scoring import score_texts, train_language_model
from leadline.llm.mixing import MixtureConfig, mix_sources
from leadline.llm.near_duplicates import MinMaxHash, find_near_duplicates
from leadline.llm.neighbours import build_index, find_nearest_neighbours
from leadline.llm.packing import PackingConfig, pack_documents
from leadline.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from leadline.llm.tables import read_table
from leadline.llm.tokens import resolve_tokenizer_path
from leadline.llm.toxicity import train_toxicity_model, score_toxicity
from leadline.operators.joins import prefilter_by_keys
from leadline.sources.workspace import Workspace, leaves_only_result

MIXTURE = MixtureConfig(weights=(5, 2, 1), max_repeats=3)
PACKING = PackingConfig(end_id=1, capacity=2048)
TOKENIZER = "word_bpe_49k.json"


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column marking documents in the holdout fold, which must be excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


@leaves_only_result
def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(10, 0)
    scores = score_texts(docs, train_language_model(docs.where(~is_held_out)))
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        PACKING,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document row, with source weights cycling through 5, 2 and 1."""
    mixed = mix_sources(
        read_table(spark, folder, "documents"), MIXTURE, keep_skipped=True
    )
    last_copies = mixed.where("copy is null or copy = copies - 1")
    sampled_words_expr = "coalesce(copy + 1, 0) * size as taken"
    return last_copies.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words_expr, "copies"
    )


@leaves_only_result
def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates using four-word shingles and flag the document to keep in each cluster."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinMaxHash(shingle_words=4)
    )


@leaves_only_result
def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where("vec_id % 100 = 0")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines from each document and report the earlier line that each one matched."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "removed", "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using positive-unlabelled learning on 80% of the documents.

    Labels of 0 are only used to estimate the class prior; their texts are treated as unlabelled.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(5, 0)
    labels = read_table(spark, folder, "labels").where(~is_held_out)
    prior = labels.agg(avg((col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positive_ids = labels.where("toxic = 1").select("doc_id")
    positives = prefilter_by_keys(docs.select("doc_id", "text"), positive_ids).join(
        positive_ids, "doc_id", "semi"
    )
    model = train_toxicity_model(positives, docs.where(~is_held_out), prior)
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether it passes the prose policy."""
    results = apply_policy(_materialize_ledger(spark, folder), PROSE_POLICY)
    results = results.withColumn("base_failed", BASE_POLICY.failures() != 0)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *metric_columns, "base_failed", "kept"]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the additional documents and words that each policy would keep if each rule were removed."""
    return compute_ablations(
        _materialize_ledger(spark, folder), [BASE_POLICY, PROSE_POLICY]
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(4, 2)
    predictions = identify_languages(
        docs, train_language_profiles(docs.where(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def _materialize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    ledger = build_ledger(read_table(spark, folder, "documents"))
    return Workspace(spark, "quality").save("ledger", ledger).rows
