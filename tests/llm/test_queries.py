"""Tests for queries on a realistic corpus, using reference SQL where available and held-out metrics otherwise."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from leadline.llm import queries
from leadline.llm.tables import SCHEMAS


def open_corpus(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def evaluate_query_result(spark, folder: str | Path, query, metrics_sql: str) -> tuple:
    """Run `metrics_sql` over the corpus tables and the query output (`result`) and return the first row."""
    result = query(spark, str(folder)).toArrow()
    return (
        open_corpus(folder)
        .register("result", result)
        .execute(metrics_sql)
        .fetchall()[0]
    )


def test_neural_model_beats_count_baseline_on_held_out_texts(spark, sample_data):
    gain_sql = (
        "SELECT sum(score - base_score) / sum(n_tokens) FROM result WHERE held_out"
    )
    assert (
        evaluate_query_result(spark, sample_data, queries.text_scores, gain_sql)[0]
        > 0.2
    )


def test_toxicity_precision_and_recall_on_held_out_texts(spark, sample_data):
    metrics_sql = """SELECT sum(toxic * predicted) / sum(predicted), sum(toxic * predicted) / sum(toxic)
                  FROM result JOIN labels USING (doc_id) WHERE held_out"""
    precision, recall = evaluate_query_result(
        spark,
        Path(sample_data).with_name("sf0.1"),
        queries.toxicity_scores,
        metrics_sql,
    )
    assert precision > 0.95 and recall > 0.8


def test_additional_quality_rules_match_labels(spark, sample_data):
    accuracy_sql = """SELECT avg((kept = (quality = 1))::INT)
                  FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"""
    assert (
        evaluate_query_result(
            spark, sample_data, queries.quality_verdicts, accuracy_sql
        )[0]
        > 0.99
    )


def test_nearest_neighbour_recall(spark, sample_data):
    recall_sql = """WITH exact AS (
                    SELECT own.vec_id AS query_id, other.vec_id
                    FROM embeddings own JOIN embeddings other ON own.vec_id <> other.vec_id
                    WHERE own.vec_id % 100 = 0
                    QUALIFY 10 >= row_number()
                        OVER (PARTITION BY query_id ORDER BY list_distance(own.embedding, other.embedding))
                )
                SELECT count(score) / count(*) FROM exact LEFT JOIN result USING (query_id, vec_id)"""
    assert (
        evaluate_query_result(
            spark,
            Path(sample_data).with_name("sf0.1"),
            queries.similar_vectors,
            recall_sql,
        )[0]
        >= 0.95
    )
