"""Calendar joins and working-time calculations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    unix_date,
    unix_micros,
    when,
)

from leadline.functions.times import MICROS_PER_DAY, day_start, utc_date
from leadline.operators.joins import broadcast_if_small


def is_working_day() -> Column:
    """Return whether a calendar row is a working day; false if `day_type` is null."""
    return col("day_type").eqNullSafe("working")


def join_calendar_days(
    intervals: DataFrame, start_col: str, end_col: str, calendar: DataFrame
) -> DataFrame:
    """Join each interval to the calendar rows dated from `start_col` to `end_col`, inclusive.

    Both sides are binned into 32-day ranges, which turns the range join into an equi-join.
    """

    def date_bin(date_col: str) -> Column:
        return shiftright(unix_date(date_col), 5)

    binned = intervals.where(col(start_col) <= col(end_col)).withColumn(
        "_block", explode(sequence(date_bin(start_col), date_bin(end_col)))
    )
    days = broadcast_if_small(calendar.withColumn("_block", date_bin("dt")))
    return (
        binned.join(days, "_block")
        .drop("_block")
        .where(col("dt").between(col(start_col), col(end_col)))
    )


def to_working_time(
    df: DataFrame, timestamp_cols: list[str], calendar: DataFrame
) -> DataFrame:
    """Replace timestamps with cumulative microseconds elapsed on working days.

    The working time between two timestamps is then their difference. Each timestamp needs one
    lookup by date, regardless of the interval's length.
    """
    working_days = calendar.where(is_working_day())
    first_day, last_day = working_days.agg(F.min("dt"), F.max("dt")).first()
    if first_day is None:
        return df.withColumns(
            {name: when(col(name).isNotNull(), 0) for name in timestamp_cols}
        )

    # Build a lookup with one row per date, from the first working day to the day after the last.
    window = Window.partitionBy("day_type").orderBy("dt")
    fill_until = coalesce(date_sub(lead("dt").over(window), 1), date_add("dt", 1))
    date_lookup = (
        working_days.select(
            "dt", row_number().over(window).alias("nth"), fill_until.alias("until")
        )
        .withColumn("_day", explode(sequence(unix_date("dt"), unix_date("until"))))
        .selectExpr(
            "date_from_unix_date(_day) as _date", "_day = unix_date(dt) as _runs", "nth"
        )
        .selectExpr("_date", "_runs", "if(_runs, nth - 1, nth) as _days_before")
    )
    date_lookup = broadcast_if_small(date_lookup)
    min_ts = day_start(lit(first_day))
    max_ts = day_start(date_add(lit(last_day), 1))
    for name in timestamp_cols:
        clipped = when(col(name).isNotNull(), least(greatest(name, min_ts), max_ts))
        intraday_micros = when(
            col("_runs"), pmod(unix_micros(name), MICROS_PER_DAY)
        ).otherwise(0)
        df = (
            df.withColumn(name, clipped)
            .withColumn("_date", utc_date(name))
            .join(date_lookup, "_date", "left")
            .withColumn(name, col("_days_before") * MICROS_PER_DAY + intraday_micros)
            .drop(*date_lookup.columns)
        )
    return df
