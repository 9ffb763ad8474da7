"""From feed messages to typed, filtered readings with their event hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.operators.casting import blank_to_null, cast_columns
from vitalwash.operators.decode import decode_messages
from vitalwash.operators.quality import drop_sparse_rows, require_keys
from vitalwash.operators.timeline import with_event_hour
from vitalwash.session import default_parallelism
from vitalwash.sources.feed import read_feed

MESSAGE_KEY = ("message_id",)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table."""
    return read_feed(spark, table_path(data_dir, "feed_messages"))


def by_message(messages: DataFrame) -> DataFrame:
    """Messages hash-partitioned by ``message_id``.

    Decoding keeps that partitioning (explode and projections pass it
    through), so per-message statistics and everything after them run
    without any further exchange, and the one shuffle moves compact payloads
    rather than decoded rows.  The partition count is explicit: adaptive
    execution would size this shuffle by bytes and merge it into a few
    partitions, but decoding is CPU-bound.
    """
    return messages.repartition(default_parallelism(messages.sparkSession), "message_id")


def feed_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed hash-partitioned by ``message_id`` (see ``by_message``)."""
    return by_message(read_feed(spark, table_path(data_dir, "feed_messages")))


def typed_records(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Decoded and leniently typed records, one per array element."""
    return cast_columns(decode_messages(messages, keep))


def readings(messages: DataFrame, *, blank_is_missing: bool = False,
             keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Typed readings that pass the sparse-row and key filters, with ``time``.

    ``blank_is_missing`` turns empty gender, age and bmi into NULL before the
    filters, as the blank profile requires.
    """
    d = typed_records(messages, keep)
    if blank_is_missing:
        d = blank_to_null(d)
    return with_event_hour(require_keys(drop_sparse_rows(d)))


def flagged_records(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Typed records with the filter outcome: ``__sparse`` (fewer than five
    fields present), ``__nokey`` (passes that but lacks id, date or hour) and
    ``time``.  Lets reports count every rule in one pass."""
    from vitalwash.columns import KEY_FIELDS, READING_FIELDS
    from vitalwash.operators.quality import present_count

    d = typed_records(messages, keep)
    sparse = present_count(READING_FIELDS) < 5
    nokey = ~sparse & F.greatest(*[F.col(k).isNull() for k in KEY_FIELDS])
    return with_event_hour(d.withColumns({"__sparse": sparse, "__nokey": nokey}))
