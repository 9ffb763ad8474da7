"""Readers and writers, exercised through Parquet stand-ins.

Connector formats (Kafka, MongoDB, Cassandra) are not installed here; each
writer takes a format override, and these tests use Parquet with the same
calls.  All rows are made up by the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vitalwash.plans.history import publish_feed
from vitalwash.plans.readings import typed_records
from vitalwash.sources.feed import kafka_records_to_feed
from vitalwash.sources.history import csv_scan


def test_publish_feed_writes_one_unkeyed_message_per_hour(spark, tmp_path):
    base = dt.datetime(2029, 3, 1)
    messages = spark.createDataFrame(
        [(base.replace(hour=h), 1, json.dumps([{"id": f"u{h}", "hour": h}])) for h in (3, 1, 2)],
        "time timestamp_ntz, record_count int, value string")
    topic = str(tmp_path / "topic")
    publish_feed(messages, None, "wearables.hourly", fmt="parquet", path=topic)
    written = spark.read.parquet(topic)
    assert written.columns == ["topic", "value", "partition"]
    assert written.count() == 3
    decoded = typed_records(written.withColumn("message_id", F.monotonically_increasing_id()))
    assert sorted(r["id"] for r in decoded.collect()) == ["u1", "u2", "u3"]


def test_hours_stay_in_order_within_a_topic_partition(spark, tmp_path):
    hours = [dt.datetime(2029, 3, 1) + dt.timedelta(hours=h) for h in range(40)]
    messages = spark.createDataFrame([(h, 1, h.isoformat()) for h in reversed(hours)],
                                     "time timestamp_ntz, record_count int, value string").repartition(7)
    topic = str(tmp_path / "topic")
    publish_feed(messages, None, "t", fmt="parquet", path=topic, partitions=3)
    rows = spark.read.parquet(topic).select(
        "partition", F.col("value").cast("string"), F.input_file_name().alias("file")).collect()
    assert len(rows) == 40
    for p in range(3):
        own = [r for r in rows if r.partition == p]
        assert len({r.file for r in own}) == 1
        assert [r.value for r in own] == sorted(r.value for r in own)


def test_a_large_history_is_published_in_steps(spark, tmp_path):
    hours = [dt.datetime(2029, 3, 1) + dt.timedelta(hours=h) for h in range(40)]
    messages = spark.createDataFrame([(h, 1, h.isoformat()) for h in reversed(hours)] + [(None, 1, "")],
                                     "time timestamp_ntz, record_count int, value string").repartition(7)
    topic = tmp_path / "topic"
    publish_feed(messages, None, "t", fmt="parquet", path=str(topic), partitions=2, step_bytes=10 * len(hours[0].isoformat()))
    written = sorted(topic.glob("*.parquet"), key=lambda p: p.stat().st_mtime_ns)
    parts = [[(r.partition, bytes(r.value).decode()) for r in spark.read.parquet(str(p)).collect()] for p in written]
    assert max(map(len, parts)) <= 11  # a step's ten hours, and the message without a time
    for p in range(2):
        own = [value for part in parts for q, value in part if q == p]
        assert own == sorted(own)
    assert sorted(value for part in parts for _, value in part) == ["", *(h.isoformat() for h in hours)]


def test_csv_scan_reads_text_and_maps_missing_tokens(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(",id,temperature,date,hour,calories,distance,bpm,steps,age,gender,bmi\n"
                    "0,u1,-1.5,2029-03-01,7.0,80.5,NA,60.0,134.9,<30,MALE,<19\n"
                    '1,u2,nan,2029-3-2,8.0,null,1.0,N/A,,30-39,"FEMALE, self-reported",24.0\n')
    rows = {r["id"]: r for r in csv_scan(spark, str(path)).collect()}
    assert rows["u1"]["row_index"] == 0 and rows["u1"]["distance"] is None and rows["u1"]["steps"] == 134.9
    assert rows["u2"]["temperature"] is None and rows["u2"]["calories"] is None
    assert rows["u2"]["date"] == dt.date(2029, 3, 2) and rows["u2"]["gender"] == "FEMALE, self-reported"


def test_csv_scan_needs_equal_headers_and_allows_absent_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",id,date,hour\n0,u1,2029-03-01,7\n")
    (tmp_path / "b.csv").write_text(",id,date,hour\n1,u2,2029-03-01,8\n")
    rows = csv_scan(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r.row_index, r.id, r.hour, r.bpm) for r in rows] == [(0, "u1", 7.0, None), (1, "u2", 8.0, None)]
    (tmp_path / "c.csv").write_text(",date,id,hour\n2,2029-03-01,u3,9\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, str(tmp_path)).collect()


def test_kafka_records_map_to_feed_columns(spark):
    raw = spark.createDataFrame(
        [(None, b"[]", "wearables.hourly", 0, 7, dt.datetime(2029, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    feed = kafka_records_to_feed(raw, ["other", "wearables.hourly"])
    assert feed.columns == ["message_id", "topic", "topic_partition", "topic_offset", "produced_at", "value"]
    row = feed.collect()[0]
    assert (row["topic_partition"], row["topic_offset"]) == (0, 7)
    assert row["message_id"] == (1 << 56) + 7


def test_jobs_append_runs_to_their_tables(spark, data_root, tmp_path):
    from vitalwash.plans.feed import clean_feed_batch_exact

    table = str(tmp_path / "readings")
    first = clean_feed_batch_exact(spark, f"{data_root}/sf0.001", table=table)
    second = clean_feed_batch_exact(spark, f"{data_root}/sf0.001", table=table)
    assert first.count() == second.count() > 0
    assert spark.read.parquet(table).count() == 2 * first.count()
    assert dict(first.dtypes)["time"] == "timestamp_ntz"


def test_history_feed_is_published_to_the_topic(spark, data_root, tmp_path):
    from vitalwash.plans.history import publish_history_feed

    topic = str(tmp_path / "topic")
    messages = publish_history_feed(spark, f"{data_root}/sf0.001", path=topic)
    published = spark.read.parquet(topic)
    assert published.columns == ["topic", "value", "partition"]
    assert published.count() == messages.count() > 0
    assert sorted(bytes(r["value"]).decode() for r in published.collect()) == sorted(
        r["value"] for r in messages.collect())


def test_large_hours_are_published_in_several_messages(spark, data_root, tmp_path):
    from vitalwash.plans.history import publish_history_feed

    source = f"{data_root}/sf0.001"
    messages = publish_history_feed(spark, source, path=str(tmp_path / "topic"), max_records=2)
    whole = publish_history_feed(spark, source, path=str(tmp_path / "whole"))
    total = F.sum("record_count")
    assert messages.agg(F.max("record_count")).first()[0] == 2
    assert messages.agg(total).first() == whole.agg(total).first()
    assert spark.read.parquet(str(tmp_path / "topic")).count() == messages.count() > whole.count()


def test_backfill_drops_its_staged_copies(spark, data_root, tmp_path):
    from vitalwash.plans.history import clean_history_daily
    from vitalwash.session import cut_lineage, dropping_staged, scratch_root

    def staged():
        return {p.name for p in Path(scratch_root(spark).removeprefix("file:")).glob("stage-*")}

    kept = cut_lineage(spark.range(3))
    before = staged()
    assert clean_history_daily(spark, f"{data_root}/sf0.001", table=str(tmp_path / "t")).count() > 0
    with dropping_staged(spark):
        cut_lineage(spark.range(2))
        assert len(staged()) == len(before) + 1
    assert staged() == before and kept.count() == 3
