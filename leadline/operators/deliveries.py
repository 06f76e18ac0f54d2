"""Deduplicate delivered changes and partition them by month, shuffling their text columns only once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline_outer,
    isnull,
    lag,
    struct,
    trunc,
    when,
    xxhash64,
)

from leadline.functions.times import period_number, utc_date
from leadline.operators.joins import approx_hot_keys
from leadline.operators.tuning import choose_num_partitions

_GROUP_KEYS = ["_month", "issue_id", "_stretch"]
_TIME_BUCKET_WIDTH = timedelta(hours=1)
_NULL_TIME_BUCKETS = 1024


def deduplicate_changes(
    df: DataFrame,
    issue_columns: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate changes and range-partition them by UTC month and `issue_id`.

    Rows that differ only in `loaded_at` are duplicates, and the earliest is kept. `issue_columns` are
    added as if by a left join on `issue_id`. They are unioned into the same shuffle, once per issue and
    month, sorted first and forward-filled onto the changes. Hot issues are also bucketed by hour.
    If `df` is expensive to compute, pass a scan or cached DataFrame containing its rows as `among`.
    """
    among = df if among is None else among
    load_cols = [name for name in df.columns if name == "loaded_at"]
    dedup_cols = [
        "created",
        *(
            name
            for name in df.columns
            if name not in ("issue_id", "created", *load_cols)
        ),
    ]
    row_count, hot_keys = among.agg(count("*"), approx_hot_keys("issue_id")).first()
    bucket = coalesce(
        period_number("created", _TIME_BUCKET_WIDTH),
        xxhash64(*dedup_cols) % _NULL_TIME_BUCKETS,
    )
    bucket = when(col("issue_id").isin(hot_keys or []), bucket).otherwise(0)
    partition_cols = {"_month": trunc(utc_date("created"), "month"), "_stretch": bucket}

    bucketed = df.withColumns(partition_cols)
    sort_cols = [*dedup_cols, *map(asc_nulls_last, load_cols)]
    dedup_key = struct(*dedup_cols)
    if issue_columns is not None:
        issue_structs = collect_list(
            struct(*issue_columns.drop("issue_id").columns)
        ).alias("_added")
        lookup_rows = (
            among.withColumns(partition_cols)
            .select(*_GROUP_KEYS)
            .distinct()
            .join(issue_columns, "issue_id")
        )
        bucketed = bucketed.unionByName(
            lookup_rows.groupBy(*_GROUP_KEYS).agg(issue_structs),
            allowMissingColumns=True,
        )
        sort_cols = ["_is_change", *sort_cols]
        dedup_key = when(col("_is_change"), dedup_key)

    # Put `issue_id` first so that most sort comparisons are resolved by a single numeric key.
    window = Window.partitionBy("issue_id", "_stretch", "_month").orderBy(*sort_cols)
    window_cols = {
        "_is_first": dedup_key.isNotNull()
        & ~dedup_key.eqNullSafe(lag(dedup_key).over(window))
    }
    partitioned = bucketed.repartitionByRange(
        choose_num_partitions(df, row_count), *_GROUP_KEYS
    )
    output_cols = [*df.columns]
    if issue_columns is not None:
        partitioned = partitioned.withColumn("_is_change", isnull("_added"))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols["_taken"] = first("_added").over(running_window)
        output_cols.append(inline_outer("_taken"))
    return partitioned.withColumns(window_cols).where("_is_first").select(*output_cols)
