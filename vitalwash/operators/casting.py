"""Typing of decoded reading fields.

The casts are lenient: text that is not a number or date becomes NULL and no
value makes the job fail.  ``steps`` is truncated to a whole number but kept
as a double, because its fences and fill mean are fractional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwash.columns import CATEGORY_COLUMNS
from vitalwash.functions.parsing import lenient_date, lenient_double, whole_number

DOUBLE_FIELDS = ("temperature", "hour", "calories", "distance", "bpm")


def cast_columns(df: DataFrame, *, truncate_steps: bool = True) -> DataFrame:
    """Type the reading fields in one projection.

    ``temperature, hour, calories, distance, bpm`` become doubles,
    ``steps`` a truncated whole number (a double), ``date`` a date;
    ``id, age, gender, bmi`` stay text.
    """
    steps = lenient_double("steps")
    exprs = {c: lenient_double(c) for c in DOUBLE_FIELDS}
    exprs["steps"] = whole_number(steps) if truncate_steps else steps
    exprs["date"] = lenient_date("date")
    return df.withColumns(exprs)


def blank_to_null(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Exactly-empty text becomes NULL; white space and other text are kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})
