"""Join helpers that handle data skew and null keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from leadline.operators import tuning

# Keys with at least 1% of the rows are salted. Milder skew is left to Spark's adaptive skew join.
_MAX_HOT_KEYS = 100
_SALTS_PER_PARTITION = 8


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return _estimate_size_bytes(df) <= int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def approx_hot_keys(column: str) -> Column:
    """Return an aggregate that finds the values in at least 1% of rows, using a fixed-size sketch."""
    sketch = f"approx_top_k({column}, {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS})"
    is_hot_key = f"top.item is not null and top.count > 1 and top.count * {_MAX_HOT_KEYS} >= count(*)"
    return expr(f"filter({sketch}, top -> {is_hot_key}).item")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "left",
    like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left, inner or semi join to a lookup table when `df` may be skewed on the first join key.

    If the lookup is small enough for Spark to broadcast, skew is harmless and this is a plain join.
    Otherwise one pass over the key detects the hot keys for `salted_join`. If `df` is expensive
    to compute, pass a cheaper scan with roughly the same hot keys as `like`.
    """
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    hot_keys = (
        (df if like is None else like)
        .agg(approx_hot_keys(f"`{join_keys[0]}`"))
        .first()[0]
    )
    return salted_join(
        df, lookup_df, *join_keys, heavy=hot_keys, how=how, spread_by=spread_by
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    heavy: Sequence | None,
    how: str = "left",
    spread_by: Sequence[str] = (),
    unique: bool = False,
) -> DataFrame:
    """Left, inner or semi join, salting the `heavy` values of the first join key (see `approx_hot_keys`).

    Unless the lookup will be broadcast, rows with a hot or null key are salted, and the lookup rows for
    hot keys are replicated to match. The salt is derived from the input partition ID and the `spread_by`
    columns. If the lookup keys are `unique`, `hint_shuffle_hash_if_small` is applied to it.
    """
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    skew_key = col(join_keys[0])
    is_hot_key = skew_key.isin(list(heavy or []))
    num_salts = _SALTS_PER_PARTITION * tuning.SHUFFLE_PARTITIONS.of(df)
    # Unlike a random number, the input partition ID is stable across task retries. It also
    # spreads out duplicate rows.
    salt_seed = spark_partition_id() + (
        pmod(F.hash(*spread_by), num_salts) if spread_by else 0
    )
    salt = when(is_hot_key | skew_key.isNull(), salt_seed % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(salt_values))
    if unique:
        replicated_df = hint_shuffle_hash_if_small(replicated_df, like=lookup_df)
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def hint_shuffle_hash_if_small(
    lookup_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join for a lookup with unique keys, to avoid sorting the other side.

    The hash table cannot spill, so a lookup whose partitions are large or of unknown size falls back
    to a sort-merge join. A lookup that Spark will broadcast is also returned unchanged. If given,
    `like` is used for the size estimate instead.
    """
    sizing_df = lookup_df if like is None else like
    max_bytes = tuning.MAX_HASHED_BYTES.of(lookup_df) * tuning.SHUFFLE_PARTITIONS.of(
        lookup_df
    )
    if will_be_broadcast(sizing_df) or _estimate_size_bytes(sizing_df) > max_bytes:
        return lookup_df
    return lookup_df.hint("shuffle_hash")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare the result of an aggregation for a join whose other side may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key does not, because the join would reuse its partitioning; rebalancing prevents that reuse.
    """
    return aggregated_df.hint("rebalance")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it is small; otherwise prepare it for a shuffle join.

    The size estimate is enough for small files. Any other source, such as a database table, is
    checked by fetching a bounded number of rows.
    """
    if _estimate_size_bytes(df) <= tuning.MAX_UNCOUNTED_BYTES.of(df):
        return broadcast(df)
    max_rows = tuning.MAX_ROWS_IN_MEMORY.of(df)
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return prepare_for_skew_join(df)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop nearly all rows that have no match on the columns of `keys_df`, without shuffling `df`.

    If the keys are too large to broadcast, a blocked Bloom filter of bounded size is broadcast instead.
    It allows false positives, so an exact join must follow. Column types must match on both sides.
    """
    if will_be_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "semi")
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {tuning.BLOOM_FILTER_WORDS.of(df)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index} as _word")).agg(
        expr(f"bit_or({bitmask}) as _bits")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"_word = {word_index} and ({bitmask}) & ~_bits = 0"),
        "semi",
    )


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, for data with few duplicates partitioned by a subset of `keys`.

    On such data `dropDuplicates` is several times slower, because it aggregates every column twice.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    return df.withColumn("_nth", row_number).where("_nth = 1").drop("_nth")


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that have a match in `other_df`, using null-safe equality on `join_keys`."""
    return _null_safe_join(df, other_df, join_keys, "semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that have no match in `other_df`, using null-safe equality on `join_keys`."""
    return _null_safe_join(df, other_df, join_keys, "anti")


def _estimate_size_bytes(df: DataFrame) -> float:
    """Return the size estimate shown by `explain("cost")`: the file size, or a huge value if unknown.

    Spark has no public API for this. If the private API is unavailable, every table is treated as
    large, which affects performance but not results.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except (AttributeError, Py4JError):
        return math.inf


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    renamed_df = other_df.selectExpr(
        *(f"`{name}` as `_other_{name}`" for name in join_keys)
    )
    join_condition = " and ".join(f"`{name}` <=> `_other_{name}`" for name in join_keys)
    return df.join(renamed_df, expr(join_condition), how)
