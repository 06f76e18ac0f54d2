"""Tests for Arrow batch size limits and caching in Python workers."""

from __future__ import annotations

import pyarrow as pa

from leadline.llm import queries, stages, tokens
from leadline.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import Doc, make_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_stage_limits_arrow_batch_size_unless_set_by_user(spark, set_conf):
    docs = make_df(spark, [Doc(1, "some words")])
    set_conf(MAX_BATCH_BYTES_KEY, 123_456)
    stages.pack_sequences(spark, docs, "")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "123456"

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    stages.pack_sequences(spark, docs, "")
    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "repeat('a', 10000) || id as text"
    )
    batch_sizes = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(row.n for row in batch_sizes.collect()) < 5e6


def test_full_encoder_cache_retains_earliest_words(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 100)
    encoder = Encoder(resolve_tokenizer_path(queries.TOKENIZER))
    cache_misses = []
    expected_ids, _ = encoder.encode(pa.array(["the usual words"]))
    encoder.encode(pa.array([" ".join(f"rare{i}" for i in range(200))]))
    original_remember = encoder._remember
    monkeypatch.setattr(
        encoder,
        "_remember",
        lambda keys, new_words: cache_misses.extend(new_words)
        or original_remember(keys, new_words),
    )
    assert (
        encoder.encode(pa.array(["the usual words"]))[0].tolist()
        == expected_ids.tolist()
    )
    assert not cache_misses
