"""Tests for publishing: reruns, restarts, failures, and an end-to-end run between two databases."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit
from leadline.sources.counting import get_observed_counts
from tests.building import at, make_tracker
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def example(spark):
    return make_tracker(spark, **TABLES)


def test_get_observed_counts_returns_none_when_observation_is_optimized_away(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*")).where(lit(False)).collect()
    assert get_observed_counts(observation) is None
