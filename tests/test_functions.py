"""Tests for column expressions, using Python and NumPy as reference implementations."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql.functions import col

from leadline.functions import times
from leadline.functions.numbers import floor_divide, round_scaled, sum_days
from leadline.functions.sizes import size_points
from leadline.settings import DEFAULTS
from leadline.sources.schemas import DOUBLE, TEXT, conform_to_schema, build_schema
from tests.building import at, make_df
from tests.comparing import collect_rows


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression.alias("result")))]


def test_year_week_label_matches_strftime_over_four_decades(spark):
    days = [date(1995, 1, 1) + timedelta(days=offset) for offset in range(14_610)]
    assert evaluate(spark, times.year_week_label("x"), "date", days) == [
        f"{d:%Y-%U}" for d in days
    ]


def test_date_conversions_use_utc_before_and_after_epoch(spark):
    timestamp_strings = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
    ]
    timestamps = [at(text) for text in timestamp_strings]
    assert evaluate(spark, times.utc_date("x"), "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, times.day_start("x"), "date", [date(2024, 3, 1)]) == [
        at("2024-03-01")
    ]


def test_round_scaled_matches_numpy_for_every_minute_of_100_days(spark):
    days = np.arange(-1440, 144_000) / 1440
    rounded = evaluate(spark, round_scaled(col("x"), 2), "double", days.tolist())
    assert rounded == np.round(days, 2).tolist()


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert evaluate(spark, floor_divide(col("x"), 7), "long", values) == [
        v // 7 for v in values
    ]


def test_sum_days_is_exact_and_returns_zero_for_all_nulls(spark):
    assert evaluate(spark, sum_days("x"), "double", [0.1] * 3 + [None]) == [0.3]
    assert evaluate(spark, sum_days("x"), "double", [None]) == [0.0]


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-03-04T09:15:30.117+03:00": at("2024-03-04 06:15:30.117"),
        "2024-02-29T23:59:59.999999-18:00": at("2024-03-01 17:59:59.999999"),
        "0001-01-01T00:00:00Z": at("0001-01-01"),
    }
    # Synthetic inputs, each with a single defect.
    malformed = [
        *("2023-02-29T10:00:00Z", "2024-03-04T24:00:00Z", "2024-03-04T09:15:60Z"),
        *(
            "2024-03-04T09:15:30+18:01",
            "2024-03-04T09:15:30+0300",
            "2024-03-04T09:15:30",
        ),
        *(
            "2024-03-04T09:15:30Z\n",
            "2024-03-04T09:15:30.Z",
            "٢٠٢٤-03-04T09:15:30Z",
            "2024",
            "",
            None,
        ),
    ]
    parsed = evaluate(spark, times.parse_timestamp("x"), "string", [*valid, *malformed])
    assert parsed == [*valid.values(), *[None] * len(malformed)]


def test_size_points_uses_largest_exactly_matching_label(spark):
    labels = [["xs"], ["S", "XL", "m"], [None, "l"], ["Xl", " M", "XXL"], [], None]
    df = make_df(spark, "labels array<string>", [(value,) for value in labels])
    points = collect_rows(df.select(size_points(DEFAULTS).alias("sp")))
    assert points == [(1,), (8,), (5,), (None,), (None,), (None,)]


def test_conform_to_schema_reorders_casts_and_replaces_nan_with_null(spark):
    df = make_df(
        spark, "extra int, days float, name int", [(0, float("nan"), 7), (0, 2.0, None)]
    )
    conformed_df = conform_to_schema(df, build_schema(name=TEXT, days=DOUBLE))
    assert conformed_df.dtypes == [("name", "string"), ("days", "double")]
    assert collect_rows(conformed_df) == [("7", None), (None, 2.0)]
