"""Hourly series of subjects, and heart-rate estimates: as good as the hour's median, blind to their own date."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from vitalwash.operators.subjects import hourly_series, with_heart_rate_estimate
from vitalwash.plans import history


def test_estimates_beat_the_median_of_the_hour(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = history.estimate_missing_heart_rate(spark, data)
    rows = history.history(spark, data)
    assert found.count() == rows.count() and found.filter("estimate IS NULL OR isnan(estimate)").isEmpty()
    known = found.join(rows.select("row_index", "hour"), "row_index").filter(
        "bpm IS NOT NULL AND hour BETWEEN 0 AND 23 AND hour = floor(hour)")
    medians = known.groupBy("hour").agg(F.median("bpm").alias("median"))
    errors = known.join(medians, "hour").agg(F.avg(F.abs(F.col("estimate") - F.col("bpm"))),
                                             F.avg(F.abs(F.col("median") - F.col("bpm")))).first()
    assert errors[0] <= 1.05 * errors[1]


def test_a_date_does_not_inform_itself(spark, data_root):
    rows = history.history(spark, f"{data_root}/sf0.001").select("row_index", "id", "date", "hour", "bpm")
    changed = rows.withColumn("bpm", F.when(F.col("date") == "2029-03-07", F.lit(99.7)).otherwise(F.col("bpm")))

    def estimates(df):
        return {r.row_index: r.estimate for r in with_heart_rate_estimate(df).filter("date = '2029-03-07'").collect()}

    assert estimates(rows) == estimates(changed) != {}


def test_no_other_date_gives_zero(spark):
    rows = spark.createDataFrame([(1, "a", None, 1.0, 60.0), (2, None, None, None, None)],
                                 "row_index long, id string, date string, hour double, bpm double")
    assert [r.estimate for r in with_heart_rate_estimate(rows).collect()] == [0.0, 0.0]


def test_readings_of_an_hour_are_combined_without_sorting_them(spark, capsys):
    hour = dt.datetime(2029, 3, 1, 7)
    rows = spark.createDataFrame(
        [(1, "a", hour, 60.0, "30-39", "MALE"), (2, "a", hour, 70.0, "40-49", ""), (3, "a", hour, None, None, "FEMALE"),
         (4, "a", hour, 110.0, "30-39", None), (5, "a", hour, float("nan"), "", None)],
        "row_index long, id string, time timestamp_ntz, bpm double, age string, gender string").selectExpr(
        "*", "CAST(NULL AS string) AS bmi", *[f"bpm AS {c}" for c in ("temperature", "calories", "distance", "steps")])
    found = hourly_series(rows)
    assert [(r.readings, r.bpm, r.steps, r.age, r.gender, r.bmi) for r in found.collect()] == [
        (5, 80.0, 80.0, "30-39", "FEMALE", None)]
    hourly_series(rows).explain()
    # The last aggregate of a plan is the one that gets the readings.
    assert re.findall(r"\w*Aggregate", capsys.readouterr().out)[-1] == "HashAggregate"
