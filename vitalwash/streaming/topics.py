"""One topic per health domain, split from the mixed feed.

A consumer of one domain gets that domain's measures alone.  Every source
message becomes at most one message per topic, so its readings stay together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwash.columns import MEASURES
from vitalwash.plans.readings import by_message, readings
from vitalwash.sources.connectors import kafka_sink

#: The measures of each domain.
DOMAINS = {"heart": ("bpm",), "activity": ("calories", "distance", "steps"), "temperature": ("temperature",)}
SUBJECT = ("id", "date", "hour", "time", "age", "gender", "bmi")
DOMAIN_COLUMNS = ["domain", "message_id", "record_no", *SUBJECT, *MEASURES]


def split_by_domain(rows: DataFrame, domains: Mapping[str, Sequence[str]] = DOMAINS) -> DataFrame:
    """One row per reading and domain of which it has a measure; the other
    domains' measures are NULL."""
    def part(name: str, own: Sequence[str]):
        measures = [(F.col(c) if c in own else F.lit(None).cast("double")).alias(c) for c in MEASURES]
        return F.when(F.coalesce(*own).isNotNull(), F.struct(F.lit(name).alias("domain"), *measures))

    parts = F.array(*[part(name, own) for name, own in domains.items()])
    return rows.select("message_id", "record_no", *SUBJECT, F.explode(F.array_compact(parts)).alias("part")).select(
        "part.domain", "message_id", "record_no", *SUBJECT, *[f"part.{c}" for c in MEASURES])


def packed_by_message(rows: DataFrame) -> DataFrame:
    """``domain, message_id, value``: a JSON array of each source message's
    readings, in order, without the fields that are NULL."""
    reading = F.struct(*SUBJECT, *MEASURES)
    in_order = F.array_sort(F.collect_list(F.struct("record_no", reading.alias("reading"))))
    return rows.groupBy("domain", "message_id").agg(F.to_json(F.transform(in_order, lambda r: r["reading"])).alias("value"))


def domain_stream(messages: DataFrame, root: str, *, servers: str | None = None, prefix: str = "health.",
                  fmt: str = "kafka", trigger: dict | None = None) -> StreamingQuery:
    """Publish a feed stream to the topics ``<prefix><domain>``.

    The split rows are also kept under ``<root>/rows``, a folder per batch that is
    overwritten if the batch runs again.  Topics may then get messages again.
    Formats other than Kafka write the topics to folders under ``root``.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        rows = f"{root}/rows/epoch={epoch}"
        split_by_domain(batch).write.mode("overwrite").parquet(rows)
        packed = packed_by_message(batch.sparkSession.read.parquet(rows))
        for domain in DOMAINS:
            place = {} if fmt == "kafka" else {"path": f"{root}/topics/{prefix}{domain}/epoch={epoch}"}
            kafka_sink(packed.filter(F.col("domain") == domain), servers, prefix + domain, fmt=fmt,
                       mode="append" if fmt == "kafka" else "overwrite", **place)

    writer = (readings(by_message(messages)).writeStream.foreachBatch(publish)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()
