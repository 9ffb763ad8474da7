"""Hand-computed cases of the decoding, typing and cleaning rules.

All inputs are small made-up readings built by the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitalwash.columns import SENTINEL
from vitalwash.operators.casting import blank_to_null
from vitalwash.operators.clean import (
    clean_readings,
    clip_iqr,
    clip_outliers,
    clip_sigma,
    impute_mean,
    impute_mode,
    impute_random_category,
)
from vitalwash.operators.decode import decode_messages
from vitalwash.operators.quality import drop_sparse_columns, drop_sparse_rows, require_keys
from vitalwash.operators.timeline import trim_leading, with_event_hour
from vitalwash.plans.readings import readings, typed_records
from vitalwash.profiles import BLANK_PROFILE, SENTINEL_PROFILE

FEED_DDL = ("message_id bigint, topic string, topic_partition int, topic_offset bigint, "
            "produced_at timestamp, value binary")
TYPED_DDL = ("k int, id string, temperature double, date date, hour double, calories double, "
             "distance double, bpm double, steps double, age string, gender string, bmi string")
FIELDS = ["id", "temperature", "date", "hour", "calories", "distance", "bpm", "steps",
          "age", "gender", "bmi"]


def feed_of(spark, payloads):
    now = dt.datetime(2029, 3, 1, 12, 0)
    rows = [(i, "wearables.hourly", 0, i, now, None if p is None else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_DDL)


def typed_of(spark, rows):
    """Typed readings from dicts; unspecified fields are NULL."""
    full = [tuple([i] + [r.get(f) for f in FIELDS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, TYPED_DDL)


def column(df, name, key="k"):
    return [r[name] for r in df.orderBy(key).collect()]


# Decoding -------------------------------------------------------------------------

def test_bare_nan_becomes_sentinel_and_text_nan_stays(spark):
    feed = feed_of(spark, ['[{"age":NaN}]', '[{"age":null}]', '[{"age":"NaN"}]'])
    ages = column(decode_messages(feed, ["message_id"]), "age", "message_id")
    assert ages == [SENTINEL, None, "NaN"]


def test_bad_payloads_give_no_rows_and_a_lone_object_one(spark):
    payloads = ["junk", "[]", '[{"id":"a"', '{"id":"lone"}', None, "", "null", "[1, 2]",
                '[{"id":"x"}, 5]', '[null, {"id":"y"}]', "heartbeat"]
    decoded = decode_messages(feed_of(spark, payloads), ["message_id"])
    counts = {r["message_id"]: r["count"] for r in decoded.groupBy("message_id").count().collect()}
    assert counts == {3: 1}


def test_numbers_and_nested_values_as_text(spark):
    feed = feed_of(spark, ['[{"id":"a","hour":23,"steps":"134.9","bpm":71.5,'
                           '"gender":{"x":[1, 2]},"BPM":"9","extra":1}]'])
    row = decode_messages(feed, ["message_id"]).collect()[0]
    assert (row["hour"], row["steps"], row["bpm"], row["gender"]) == ("23", "134.9", "71.5", '{"x":[1,2]}')


def test_steps_cast_truncates_and_rejects(spark):
    values = ["134.0", "134.9", "-1.9", "1e3", "3000000000", SENTINEL, "", " 12 ", "1f", "0x1A", "NaN"]
    payload = json.dumps([{"id": "a", "steps": v} for v in values])
    steps = column(typed_records(feed_of(spark, [payload])), "steps", "record_no")
    assert steps == [134.0, 134.0, -1.0, 1000.0, None, None, None, 12.0, None, None, None]


def test_numbers_keep_infinities_and_drop_nan(spark):
    payload = json.dumps([{"id": "a", "bpm": v} for v in ["inf", "-Infinity", "NaN", '"NaN"', "7e-1"]])
    bpm = column(typed_records(feed_of(spark, [payload])), "bpm", "record_no")
    assert bpm == [float("inf"), float("-inf"), None, None, 0.7]


def test_dates_read_leniently(spark):
    values = ["2029-03-14", "2029-3-7", " 2029-03-07T05:00", "2029-03", "2029", "03/14/2029",
              "20290405", "2029-02-30", "2029 03 07"]
    payload = json.dumps([{"id": "a", "date": v} for v in values])
    dates = column(typed_records(feed_of(spark, [payload])), "date", "record_no")
    assert dates == [dt.date(2029, 3, 14), dt.date(2029, 3, 7), dt.date(2029, 3, 7),
                     dt.date(2029, 3, 1), dt.date(2029, 1, 1), None, None, None, dt.date(2029, 1, 1)]


# Quality filters -------------------------------------------------------------------

def test_blank_to_null_only_for_exactly_empty(spark):
    df = typed_of(spark, [{"gender": ""}, {"gender": " "}, {"gender": SENTINEL}])
    assert column(blank_to_null(df), "gender") == [None, " ", SENTINEL]


def test_sparse_rows_and_keys(spark):
    five = {"id": "a", "temperature": 1.0, "date": dt.date(2029, 3, 1), "hour": 1.0, "bpm": 60.0}
    four = {"id": "a", "temperature": 1.0, "date": dt.date(2029, 3, 1), "hour": 1.0}
    sentinels = {"id": "a", "date": dt.date(2029, 3, 1), "hour": 1.0,
                 "age": SENTINEL, "gender": SENTINEL, "bmi": SENTINEL}
    no_id = {**five, "id": None, "calories": 1.0}
    sentinel_id = {**five, "id": SENTINEL}
    df = typed_of(spark, [five, four, sentinels, no_id, sentinel_id])
    assert column(drop_sparse_rows(df), "k") == [0, 2, 3, 4]
    assert column(require_keys(drop_sparse_rows(df)), "k") == [0, 2, 4]


def test_event_hour(spark):
    hours = [0.0, 7.9, 23.0, 23.999, 24.0, -1.0, 100.0, -0.5]
    df = typed_of(spark, [{"date": dt.date(2029, 3, 1), "hour": h} for h in hours])
    times = column(with_event_hour(df), "time")
    base = dt.datetime(2029, 3, 1)
    assert times == [base, base.replace(hour=7), base.replace(hour=23), base.replace(hour=23),
                     None, None, None, None]


def test_sparse_columns(spark):
    rows = [(i, i if i < 3 else None, i if i < 2 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    assert drop_sparse_columns(df, 0.3).columns == ["a", "b"]
    with pytest.raises(ValueError):
        drop_sparse_columns(df, 0.3, required=["c"])


def test_trim_keeps_first_hour_with_a_value(spark):
    base = dt.datetime(2029, 3, 1)
    rows = []
    for h in range(4):
        for j in range(2):
            calories = 5.0 if (h == 1 and j == 0) or h > 1 else None
            rows.append((h * 2 + j, base.replace(hour=h), calories))
    df = spark.createDataFrame(rows, "k int, time timestamp_ntz, calories double")
    kept = trim_leading(df, "time", "calories")
    assert sorted(r["time"].hour for r in kept.collect()) == [1, 1, 2, 2, 3, 3]
    empty = df.withColumn("calories", F.lit(None).cast("double"))
    assert trim_leading(empty, "time", "calories").count() == 0


# Caps ---------------------------------------------------------------------------

def _steps_frame(spark, values, col="calories"):
    return typed_of(spark, [{col: v, "id": "a"} for v in values])


def test_iqr_fences(spark):
    values = [-100.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 100.0, None]
    out = clip_iqr(_steps_frame(spark, values), ["calories"], exact=True)
    assert column(out, "calories") == [-2.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 26.0, None]


def test_iqr_then_mean_fill_is_fractional(spark):
    values = [-100.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 100.0, None]
    capped = clip_iqr(_steps_frame(spark, values, "steps"), ["steps"], exact=True)
    assert column(impute_mean(capped, ["steps"]), "steps")[-1] == pytest.approx(12.375)


def test_zero_iqr_flattens(spark):
    out = clip_iqr(_steps_frame(spark, [0.0] * 7 + [9.0]), ["calories"], exact=True)
    assert column(out, "calories") == [0.0] * 8


def test_sigma_caps_one_round(spark):
    out = clip_sigma(_steps_frame(spark, [70.0] * 11 + [190.0], "bpm"), ["bpm"])
    assert column(out, "bpm")[-1] == pytest.approx(183.923048, abs=1e-6)
    small = clip_sigma(_steps_frame(spark, [70.0] * 9 + [1000.0], "bpm"), ["bpm"])
    assert column(small, "bpm")[-1] == 1000.0


def test_degenerate_statistics_leave_values(spark):
    df = typed_of(spark, [{"id": "a", "bpm": 70.0}, {"id": "b"}])
    capped = clip_outliers(df, ["calories"], ["bpm"], exact=True)
    assert column(capped, "bpm") == [70.0, None]
    filled = impute_mean(capped, ["calories", "bpm"])
    assert column(filled, "calories") == [0.0, 0.0]
    assert column(filled, "bpm") == [70.0, 70.0]


def test_approximate_quartiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    df = _steps_frame(spark, values)
    from vitalwash.operators.stats import quartiles
    q = quartiles(df, ["calories"], [], exact=False).collect()[0]
    assert abs(q["q1"] - 250) <= 10 and abs(q["q3"] - 750) <= 10


# Categories -----------------------------------------------------------------------

def test_sentinel_draw_is_one_observed_value(spark):
    df = typed_of(spark, [{"bmi": v} for v in ["<19", "21.0", SENTINEL, SENTINEL, None]])
    out = column(impute_random_category(df, "bmi", replaces="sentinel", seed=1), "bmi")
    assert out[:2] == ["<19", "21.0"] and out[2] == out[3] and out[2] in ("<19", "21.0")
    assert out[4] is None
    only = typed_of(spark, [{"bmi": SENTINEL}, {"bmi": SENTINEL}])
    assert column(impute_random_category(only, "bmi", replaces="sentinel"), "bmi") == [SENTINEL] * 2


def test_draw_is_repeatable(spark):
    df = typed_of(spark, [{"bmi": v} for v in ["<19", "21.0", "22.0", "23.0", SENTINEL]])
    first = column(impute_random_category(df, "bmi", seed=7), "bmi")
    assert column(impute_random_category(df.repartition(3), "bmi", seed=7), "bmi") == first


def test_null_draw_from_all_values(spark):
    df = typed_of(spark, [{"bmi": v} for v in [None, None, SENTINEL, "<19"]])
    out = column(impute_random_category(df, "bmi", replaces="null", seed=3), "bmi")
    assert out[0] == out[1] and out[0] in (None, SENTINEL, "<19") and out[2:] == [SENTINEL, "<19"]


def test_mode_fill_with_missing_voting(spark):
    df = typed_of(spark, [{"gender": v} for v in [None, None, "FEMALE"]])
    voting = impute_mode(df, ["gender"], fallbacks={"gender": "MALE"})
    assert column(voting, "gender") == ["MALE", "MALE", "FEMALE"]
    present = impute_mode(df, ["gender"], fallbacks={"gender": "MALE"}, count_missing=False)
    assert column(present, "gender") == ["FEMALE", "FEMALE", "FEMALE"]


def test_mode_tie_goes_to_smallest_value(spark):
    df = typed_of(spark, [{"gender": v} for v in ["MALE", "FEMALE", None, None, None]])
    df = df.filter(F.col("gender").isNotNull()).unionByName(
        typed_of(spark, [{"gender": None}]).withColumn("k", F.lit(9)))
    out = impute_mode(df, ["gender"], fallbacks={"gender": "MALE"})
    assert column(out, "gender") == ["MALE", "FEMALE", "FEMALE"]


def test_sentinel_mode_is_shared_by_both_fills(spark):
    rows = [{"gender": v, "id": "a", "hour": 1.0, "date": dt.date(2029, 3, 1)}
            for v in [SENTINEL, SENTINEL, "FEMALE", None]]
    out = clean_readings(typed_of(spark, rows), SENTINEL_PROFILE, exact=True)
    assert column(out, "gender") == [SENTINEL, SENTINEL, "FEMALE", SENTINEL]
    rows = [{"gender": v, "id": "a", "hour": 1.0, "date": dt.date(2029, 3, 1)}
            for v in [SENTINEL, "FEMALE", "FEMALE", None]]
    out = clean_readings(typed_of(spark, rows), SENTINEL_PROFILE, exact=True)
    assert column(out, "gender") == ["FEMALE"] * 4


def test_blank_profile_fallback(spark):
    payload = json.dumps([{"id": "a", "date": "2029-03-01", "hour": 1, "temperature": 1,
                           "bpm": 60, "age": ""} for _ in range(3)])
    rows = readings(feed_of(spark, [payload]), blank_is_missing=True)
    out = clean_readings(rows, BLANK_PROFILE, ["message_id"], exact=True)
    assert column(out, "age", "record_no") == ["less30"] * 3


def test_blank_profile_keeps_sentinel(spark):
    rows = [{"gender": v, "bmi": v, "id": "a", "hour": 1.0, "date": dt.date(2029, 3, 1)}
            for v in [SENTINEL, SENTINEL, None]]
    out = clean_readings(typed_of(spark, rows), BLANK_PROFILE, exact=True)
    assert column(out, "gender") == [SENTINEL, SENTINEL, SENTINEL]
    assert column(out, "bmi")[:2] == [SENTINEL, SENTINEL]


def test_cleaning_keeps_every_row_and_present_values(spark):
    rows = [{"id": "a", "calories": float(v), "temperature": None if v % 3 == 0 else float(v)}
            for v in range(40)]
    df = typed_of(spark, rows)
    out = clean_readings(df, SENTINEL_PROFILE, exact=True)
    assert out.count() == df.count()
    before = column(df, "temperature")
    after = column(out, "temperature")
    assert all(b == a for b, a in zip(before, after) if b is not None)
    assert all(a is not None for a in after)


def test_scope_results_ignore_partitioning(spark):
    rows = [{"id": "a", "bpm": float(60 + (i * 7) % 50), "steps": float((i * 13) % 400),
             "bmi": SENTINEL if i % 5 == 0 else f"{19 + i % 4}.0", "gender": None if i % 4 else "MALE"}
            for i in range(60)]
    df = typed_of(spark, rows).withColumn("scope", (F.col("k") % 3).cast("int"))
    one = clean_readings(df.coalesce(1), SENTINEL_PROFILE, ["scope"], exact=True, seed=5)
    many = clean_readings(df.repartition(7), SENTINEL_PROFILE, ["scope"], exact=True, seed=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_window_and_grouped_statistics_agree(spark):
    """Bounded scopes use window aggregates, large ones grouped aggregates
    joined back; both give the same cleaning."""
    rows = [{"id": "a", "bpm": float(60 + (i * 7) % 50) if i % 6 else None,
             "calories": float((i * 37) % 300) if i % 5 else None, "steps": float((i * 13) % 400),
             "bmi": SENTINEL if i % 5 == 0 else (None if i % 7 == 0 else f"{19 + i % 4}.0"),
             "gender": None if i % 4 == 0 else (SENTINEL if i % 9 == 0 else "MALE"),
             "age": "" if i % 8 == 0 else "<30"}
            for i in range(90)]
    df = typed_of(spark, rows).withColumn("scope", (F.col("k") % 4).cast("int"))
    for profile in (SENTINEL_PROFILE, BLANK_PROFILE):
        for exact in (True, False):
            grouped = clean_readings(df, profile, ["scope"], exact=exact, seed=2)
            windowed = clean_readings(df.repartition(3, "scope"), profile, ["scope"], exact=exact,
                                      seed=2, bounded=True)
            assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, windowed.collect()))


def test_an_infinite_value_leaves_the_others_alone(spark):
    from vitalwash.operators.clean import clip_sigma

    rows = [(1, 60.0), (1, 61.0), (1, 62.0), (1, float("inf"))]
    for bounded in (True, False):
        out = clip_sigma(spark.createDataFrame(rows, "m int, bpm double"), ["bpm"], ["m"], bounded=bounded)
        assert sorted(r.bpm for r in out.collect()) == [60.0, 61.0, 62.0, float("inf")]
