"""Decoding feed messages into reading records.

A message value is UTF-8 JSON: an array of reading objects (a lone object
counts as a one-element array).  Every field is read as text with a fixed
schema, so numbers keep their digits, a bare ``NaN`` becomes the five
characters ``"NaN"`` and nested values become compact JSON text.  Malformed,
truncated or non-object payloads give no records; they are not errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwash.columns import READING_FIELDS


def record_schema(fields: Sequence[str] = READING_FIELDS) -> T.ArrayType:
    """``array<struct<field: string, ...>>`` for the given field names."""
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def decode_payload(df: DataFrame, col: str = "value", out: str = "payload") -> DataFrame:
    """Bytes to UTF-8 text."""
    return df.withColumn(out, F.col(col).cast("string"))


def parsed_records(text: Column, fields: Sequence[str] = READING_FIELDS) -> Column:
    """The JSON text parsed to an array of all-text records.

    NULL when the text is not a JSON array of objects (or a lone object):
    malformed or truncated JSON, ``null``, plain text, or an array holding
    any non-object element.  Bare ``NaN``/``Infinity`` tokens are accepted.
    """
    arr = F.from_json(text, record_schema(fields), {"allowNonNumericNumbers": "true"})
    return F.when(~F.exists(arr, lambda r: r.isNull()), arr)


def parse_json_array(df: DataFrame, col: str = "payload", out: str = "records",
                     fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Parse a text column into an array of all-text records (NULL if invalid)."""
    return df.withColumn(out, parsed_records(F.col(col), fields))


def explode_records(df: DataFrame, col: str = "records", pos: str = "record_no",
                    out: str = "record") -> DataFrame:
    """One row per array element with its 0-based position; NULL or empty
    arrays give no rows."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.posexplode(col).alias(pos, out))


def flatten_struct(df: DataFrame, col: str = "record") -> DataFrame:
    """Struct fields to top-level columns."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, f"{col}.*")


def decode_messages(feed: DataFrame, keep: Sequence[str] = ("message_id",),
                    fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Feed rows to one text record per array element.

    Only ``value`` and the ``keep`` columns are read, so the scan prunes the
    rest.  Output: ``keep``, ``record_no`` (int) and the reading fields as text.
    """
    records = parsed_records(F.col("value").cast("string"), fields)
    return (
        feed.select(*keep, F.posexplode(records).alias("record_no", "record"))
        .select(*keep, F.col("record_no").cast("int").alias("record_no"), "record.*")
    )
