"""Event time of readings and history-order operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwash.functions.parsing import event_hour, is_present_number, strict_ymd_date, truncated_int
from vitalwash.operators.ordering import ordinal


def with_event_hour(df: DataFrame, date: str = "date", hour: str = "hour",
                    out: str = "time") -> DataFrame:
    """Add ``out``: ``date`` plus ``floor(hour)`` hours as ``timestamp_ntz``;
    NULL (the row stays) when the whole hour is outside 0-23."""
    return df.withColumn(out, event_hour(date, hour))


def normalize_date_hour(df: DataFrame, date: str = "date", hour: str = "hour") -> DataFrame:
    """Add ``date_value`` (a real calendar date written year-month-day, else
    NULL) and ``hour_value`` (hour truncated toward zero; NULL for NULL or
    NaN; out-of-range hours kept)."""
    return df.withColumns({
        "date_value": strict_ymd_date(date),
        "hour_value": truncated_int(hour),
    })


def valid_time(date: str = "date", hour: str = "hour"):
    """The history event hour as an expression: a year-month-day date plus
    the hour truncated toward zero, when that lies in 0-23; else NULL."""
    return event_hour(strict_ymd_date(date), F.col(hour), truncate=True)


def with_valid_time(df: DataFrame, date: str = "date", hour: str = "hour",
                    out: str = "time") -> DataFrame:
    """Add the history event hour (see ``valid_time``)."""
    return df.withColumn(out, valid_time(date, hour))


def first_valid(df: DataFrame, time: str, cols: Sequence[str]) -> DataFrame:
    """Per column, the earliest ``time`` at which it is neither NULL nor NaN
    (one aggregate; long form ``column_name, first_time``)."""
    agg = df.agg(*[F.min(F.when(is_present_number(c), F.col(time))).alias(f"__f{i}")
                   for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', `__f{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, first_time)")


def trim_leading(df: DataFrame, time: str = "time", col: str = "calories") -> DataFrame:
    """Drop rows before the earliest ``time`` at which ``col`` has a value,
    keeping that hour; no value at all keeps no rows.

    The cutoff is a one-row aggregate, broadcast to the filter.
    """
    cutoff = df.agg(F.min(F.when(is_present_number(col), F.col(time))).alias("__cutoff"))
    return (df.join(F.broadcast(cutoff), F.col(time) >= F.col("__cutoff"), "inner")
              .drop("__cutoff"))


def distinct_hours(df: DataFrame, time: str = "time") -> DataFrame:
    """One row per distinct non-NULL ``time``: readings in it and the number
    of distinct hours (the same on every row).

    The hour count is a window over the per-hour table, one row per hour.
    """
    hours = df.filter(F.col(time).isNotNull()).groupBy(time).agg(
        F.count(F.lit(1)).alias("readings"))
    return hours.withColumn("n_hours", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))


def sort_by_time(df: DataFrame, keys: Sequence[str], tiebreak: str,
                 out: str = "position") -> DataFrame:
    """Gap-free 0-based position in ascending ``keys`` order (NULL last), ties
    broken by the unique integer ``tiebreak``.  Distributed: see
    ``vitalwash.operators.ordering``."""
    return ordinal(df, keys, tiebreak, out=out)


def row_ordinal(df: DataFrame, time: str, tiebreak: str, out: str = "ordinal") -> DataFrame:
    """Gap-free 0-based position in ``(time, tiebreak)`` order."""
    return ordinal(df, [time], tiebreak, out=out)
