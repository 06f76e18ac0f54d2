"""Tests that results are unchanged when tasks fail part-way and are retried."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from leadline.llm import stages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import Doc, replace_random_words, make_df, generate_text


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each first task attempt for partition 1 after it emits its batches."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and not task_context.attemptNumber():
            raise ConnectionError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "stage", [stages.drop_repeated_lines, stages.mix_to_weights, stages.pack_sequences]
)
def test_task_retry_does_not_change_result(spark, stage):
    rng = random.Random(1)
    texts = [generate_text(rng, 100) for _ in range(40)]
    docs = make_df(
        spark,
        [
            Doc(n, replace_random_words(rng, texts[n % 40], n % 3), source="ab"[n % 2])
            for n in range(120)
        ],
    )
    assert_same_rows(
        collect_rows(stage(spark, inject_task_failure(docs), "")),
        collect_rows(stage(spark, docs, "")),
    )
