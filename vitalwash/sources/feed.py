"""The hourly message feed, as a table or as a stream.

A feed record is one message of the topic: an unkeyed UTF-8 JSON array of
readings plus the topic coordinates.  In production the feed is a Kafka
topic; a Parquet table or folder with the same columns stands in for it in
batch jobs and tests.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_DDL = (
    "message_id bigint, topic string, topic_partition int, topic_offset bigint, "
    "produced_at timestamp, value binary"
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a batch table (one row per message)."""
    return spark.read.schema(FEED_DDL).parquet(path)


def feed_file_stream(
    spark: SparkSession,
    directory: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``directory`` or any
    folder below it.

    ``pattern`` selects which files of the folder belong to the feed and
    ``max_files_per_trigger`` bounds how many a micro-batch takes, the
    file-source counterpart of ``maxOffsetsPerTrigger``.
    """
    reader = (spark.readStream.schema(FEED_DDL).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)


def kafka_source(
    spark: SparkSession,
    servers: str,
    topics: str | Iterable[str],
    *,
    fmt: str = "kafka",
    **options: str,
) -> DataFrame:
    """Subscribe to one or more topics and return feed-shaped rows.

    Offsets start where the checkpoint says, or at the connector default;
    pass ``startingOffsets``, ``maxOffsetsPerTrigger`` or ``minPartitions``
    through ``options``.  See ``kafka_records_to_feed`` for the message identity.
    """
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    raw = (
        spark.readStream.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(names))
        .options(**options)
        .load()
    )
    return kafka_records_to_feed(raw, names)


def kafka_records_to_feed(raw: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Map the connector's record columns to the feed columns.

    ``message_id`` holds the topic's place in ``topics`` (7 bits), the partition
    (16 bits) and the offset (40 bits, a million million messages): a replay
    reproduces it and no two messages share it.  Add new topics at the end of
    the list, or later runs give other ids.
    """
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    return raw.select(
        F.shiftleft(place, 56).bitwiseOR(F.shiftleft(F.col("partition").cast("bigint"), 40))
        .bitwiseOR(F.col("offset")).alias("message_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("topic_offset"),
        F.col("timestamp").alias("produced_at"),
        F.col("value"),
    )
