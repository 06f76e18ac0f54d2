"""Performance tuning options read from the Spark session. They never affect query results."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame


class Option(NamedTuple):
    """An integer-valued Spark session option."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the option's value in the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Option("spark.sql.shuffle.partitions", 200)

MIN_SLICE_ROWS = Option("spark.leadline.minSliceRows", 4_000)
"""Minimum number of rows per slice when splitting a skewed key."""

MAX_ROWS_IN_MEMORY = Option("spark.leadline.maxRowsInMemory", 200_000)
"""Maximum measured row count for a table to be held in memory by a single task."""

BLOOM_FILTER_WORDS = Option("spark.leadline.bloomFilterWords", 2_000_000)
"""Maximum 64-bit words in a broadcast Bloom filter. False positives stay low up to about ten keys per word."""

MAX_UNCOUNTED_BYTES = Option("spark.leadline.maxUncountedBytes", 1_000_000)
"""Maximum size in bytes for a lookup table to be broadcast without counting its rows."""

MAX_HASHED_BYTES = Option("spark.leadline.maxHashedBytes", 2_000_000)
"""Maximum stored bytes per shuffle partition for a lookup table to be hash joined without a sort."""

ROWS_PER_TASK = Option("spark.leadline.rowsPerTask", 500_000)
"""Target number of rows for each task to sort or aggregate when a shuffle is sized by row count."""


def choose_num_partitions(df: DataFrame, row_count: int) -> int:
    """Return the number of partitions for a shuffle of `row_count` rows.

    Small shuffles use as many cores as possible while keeping at least a tenth of `ROWS_PER_TASK`
    in each partition.
    """
    rows_per_task = ROWS_PER_TASK.of(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / rows_per_task),
        min(num_cores, 10 * row_count // rows_per_task),
        1,
    )
