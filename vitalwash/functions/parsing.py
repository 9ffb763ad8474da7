"""Lenient parsing of numbers, dates and event hours.

Spark 4 runs with ANSI mode on, where ``cast`` raises on bad text and
``try_cast`` accepts more than a reading should (``'1f'``, ``'NaN'``).  These
helpers first check the text against the forms a reading may take and only
then cast, so bad text becomes NULL and nothing fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, or an infinity, surrounded by optional white
# space; group 1 is the number.
_NUMBER = (r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
           r"|(?i:inf|infinity)))\s*$")
# A 4-digit year, optional -month and -day of one or two digits (group 1),
# optionally followed by 'T' or a space and anything.
_LENIENT_DATE = r"(?s)^\s*([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[T ].*)?$"
# Exactly year-month-day.
_STRICT_DATE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(text: Column, pattern: str) -> Column:
    """Group 1 of ``pattern`` in ``text``; NULL when it does not match.

    One regex evaluation per value; the cast that follows sees NULL for
    anything that is not of the expected form.
    """
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def lenient_double(c: Column | str) -> Column:
    """Text to double: decimal or exponent form, white space trimmed.

    Any other text (``NaN`` with or without quotes, hex, suffixes such as
    ``1f``, empty) and NULL give NULL; ``inf``/``infinity`` keep their sign.
    """
    return _matched(_col(c).cast("string"), _NUMBER).try_cast("double")


def whole_number(value: Column | str) -> Column:
    """A double truncated toward zero, NULL outside the 32-bit integer range.

    ``134.9`` gives 134, ``-1.9`` gives -1; the result stays a double so that
    fences and means computed from it are not truncated again.
    """
    v = _col(value)
    in_range = (v > F.lit(-2147483649.0)) & (v < F.lit(2147483648.0))
    return F.when(in_range, v.try_cast("int").cast("double"))


def truncated_int(value: Column | str) -> Column:
    """A double truncated toward zero to an int; NULL for NULL, NaN or overflow."""
    v = _col(value)
    ok = v.isNotNull() & ~F.isnan(v) & (v > F.lit(-2147483649.0)) & (v < F.lit(2147483648.0))
    return F.when(ok, v.try_cast("int"))


def is_present_number(value: Column | str) -> Column:
    """True when a number is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_finite_number(value: Column | str) -> Column:
    """True when a number is not NULL, NaN or infinite."""
    return F.coalesce(F.abs(_col(value)) < F.lit(float("inf")), F.lit(False))


def lenient_date(c: Column | str) -> Column:
    """Text to date as a message field is read.

    A 4-digit year, optionally ``-month`` and ``-day`` of one or two digits,
    optionally followed by ``T`` or a space and anything; a missing month or
    day is 1.  Impossible dates and other forms give NULL.
    """
    return _matched(_col(c).cast("string"), _LENIENT_DATE).try_cast("date")


def strict_ymd_date(c: Column | str) -> Column:
    """Text to date only when written year-month-day (4-digit year, 1- or 2-digit
    month and day) and the date exists; otherwise NULL."""
    return _matched(_col(c).cast("string"), _STRICT_DATE).try_cast("date")


def event_hour(date: Column | str, hour: Column | str, *, truncate: bool = False) -> Column:
    """Date at midnight plus the whole part of the hour, as ``timestamp_ntz``.

    The whole part is ``floor(hour)`` (or truncation toward zero with
    ``truncate=True``) and must lie in 0-23, otherwise the result is NULL.
    No session time zone is involved.
    """
    d, h = _col(date), _col(hour)
    if truncate:
        ok = (h > F.lit(-1.0)) & (h < F.lit(24.0))
        whole = h.try_cast("int")
    else:
        ok = (h >= F.lit(0.0)) & (h < F.lit(24.0))
        whole = F.floor(h).cast("int")
    return F.when(ok, d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), whole))
