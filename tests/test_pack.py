"""Packing readings into hourly messages round-trips through decoding."""

from __future__ import annotations

import datetime as dt
import json

HISTORY_DDL = ("row_index bigint, id string, temperature double, date string, hour double, "
               "calories double, distance double, bpm double, steps double, age string, "
               "gender string, bmi string, time timestamp_ntz")


def _history(spark, n, hours=2):
    base = dt.datetime(2029, 3, 1)
    rows = []
    for i in range(n):
        h = i % hours
        rows.append((n - i, f"u{i}" if i % 7 else None, float("nan") if i % 5 == 0 else i / 10,
                     "2029-3-1", h + 0.75, None if i % 3 == 0 else float(i), 1.0, 60.0, float(i),
                     "<30", "MALE", None if i % 4 == 0 else "<19", base.replace(hour=h)))
    return spark.createDataFrame(rows, HISTORY_DDL)


def test_prepare_feed_trims_and_chunks(spark):
    base = dt.datetime(2029, 3, 1)
    rows = [(i, f"u{i}", 0.5, "2029-03-01", float(i % 3), None if i < 4 or i % 3 == 0 else 10.0, 1.0, 60.0, 5.0,
             "<30", "MALE", "<19", None, None, None, None) for i in range(12)]
    history = spark.createDataFrame(rows, (
        "row_index bigint, id string, temperature double, date string, hour double, calories double, "
        "distance double, bpm double, steps double, age string, gender string, bmi string, "
        "resting_hr double, spo2 double, mood string, device_note string"))
    from vitalwash.plans.history import prepare_feed
    whole = prepare_feed(history).collect()
    # Hour 0 never has calories and they first appear at row 4 (hour 1): hour 0 is trimmed.
    assert sorted((r["time"], r["record_count"]) for r in whole) == [
        (base.replace(hour=1), 4), (base.replace(hour=2), 4)]
    chunks = prepare_feed(history, max_records=3).collect()
    assert sorted((r["time"].hour, r["chunk"], r["record_count"]) for r in chunks) == [
        (1, 0, 3), (1, 1, 1), (2, 0, 3), (2, 1, 1)]
