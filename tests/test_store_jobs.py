"""The document store's repair, the keyed table, the merged history, the field
inventory and period summaries: the laws they promise."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from vitalwash.columns import IQR_COLUMNS, READING_FIELDS
from vitalwash.operators.summaries import hour_summaries, period_fences
from vitalwash.plans import feed, history
from vitalwash.sources.keyed import not_superseded, upsert


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/odd"


def test_upsert_keeps_the_newest_row_and_other_partitions(spark, tmp_path):
    ddl, table = "k string, p int, at int, v string", str(tmp_path / "t")

    def rows(*items):
        return spark.createDataFrame(items, ddl)

    def load(*items):
        upsert(spark, table, rows(*items), schema=ddl, key=["k", "p"], newest=["at"], partition="p")
        return {tuple(r) for r in spark.read.schema(ddl).parquet(table).select("k", "p", "at", "v").collect()}

    rows().write.partitionBy("p").parquet(table)
    assert load(("a", 1, 5, "x"), ("a", 1, 7, None), ("b", 2, 1, "y")) == {("a", 1, 7, None), ("b", 2, 1, "y")}
    assert load(("a", 1, 6, "old"), ("c", 1, 1, "z")) == {("a", 1, 7, None), ("b", 2, 1, "y"), ("c", 1, 1, "z")}
    new = not_superseded(rows(("a", 1, 7, "same"), ("b", 2, 2, "new"), ("d", 1, 0, "d")),
                         spark.read.schema(ddl).parquet(table), ["k", "p"], ["at"])
    assert {r.k for r in new.collect()} == {"b", "d"}


def test_merged_history_counts_every_row_once(spark, data):
    merged = store_rows = history.merge_exports_into_history(spark, data)
    sums = merged.agg(F.sum("history_rows"), F.sum("csv_rows")).first()
    exports = history.read_history_csv(spark, data)
    assert tuple(sums) == (history.history(spark, data).count(), exports.count())
    assert merged.groupBy(*READING_FIELDS).count().filter("count > 1").isEmpty()
    again = history.merge_readings(store_rows, exports)
    assert again.count() == merged.count()


def test_merge_compares_whole_readings(spark):
    ddl = ", ".join(f"{c} {'string' if c in ('id', 'date', 'age', 'gender', 'bmi') else 'double'}"
                    for c in READING_FIELDS)
    nan = float("nan")
    # Made-up readings: a missing value may be NaN, NULL or a token; case and spaces matter.
    rows = [("a", nan, "2029-3-7", 1.0, None, 0.0, 60.0, 1.0, "NA", "MALE", ""),
            ("a", None, "2029-03-07", 1.0, nan, -0.0, 60.0, 1.0, None, "MALE", None),
            ("a", None, "2029-03-07", 1.0, nan, 0.0, 60.0, 1.0, None, "MALE ", None)]
    known = history.same_form(spark.createDataFrame(rows, ddl))
    counts = sorted(r.history_rows for r in history.merge_readings(known, known.limit(0)).collect())
    assert counts == [1, 2]


def test_period_fences_stay_within_one_percent(spark, data):
    rows = history.cleanable(spark, data).cache()
    fences = history.history_fences_by_period(spark, data).cache()
    days = rows.select(F.col("date"), *IQR_COLUMNS)
    for period, start in (("day", F.col("date")), ("month", F.trunc("date", "month")), ("all", F.lit(None).cast("date"))):
        long = days.withColumn("start", start).unpivot(["start"], list(IQR_COLUMNS), "column_name", "v").filter("v IS NOT NULL")
        found = fences.filter(F.col("period") == period)
        joined = long.join(found, long["start"].eqNullSafe(found["start"])
                           & (long["column_name"] == found["column_name"]))
        ranks = joined.groupBy(found["start"], found["column_name"], "n_values").agg(
            *[F.count(F.when(F.col("v") < F.col(q), 1)).alias(f"below_{q}") for q in ("q1", "q3")],
            *[F.count(F.when(F.col("v") <= F.col(q), 1)).alias(f"upto_{q}") for q in ("q1", "q3")],
            F.count(F.lit(1)).alias("n")).collect()
        assert ranks
        for r in ranks:
            assert r.n == r.n_values
            slack = max(1, 0.01 * r.n)
            for q, share in (("q1", 0.25), ("q3", 0.75)):
                target = -(-r.n * share // 1)
                assert r[f"below_{q}"] + 1 - slack <= target <= r[f"upto_{q}"] + slack
    sums = {r[0]: r[1] for r in fences.groupBy("period").agg(F.sum("n_values")).collect()}
    assert sums["day"] == sums["month"] == sums["all"]


def test_periods_without_finite_quartiles_have_no_fences(spark):
    rows = spark.createDataFrame([("2029-03-01 01:00:00", None), ("2029-04-01 01:00:00", float("inf"))],
                                 "time string, v double").withColumn("time", F.to_timestamp_ntz("time"))
    found = {(r.period, str(r.start)): (r.n_values, r.q1, r.lower) for r in period_fences(hour_summaries(rows, ["v"])).collect()}
    assert found["month", "2029-03-01"] == (0, None, None)
    assert found["month", "2029-04-01"] == (1, float("inf"), None)


def test_report_agrees_with_the_cleaner_on_infinite_rates(spark, tmp_path):
    # Made-up message with one infinite heart rate.
    records = [{"id": f"s{i}", "date": "2029-03-07", "hour": 1, "bpm": b, "steps": 1}
               for i, b in enumerate([60, 61, 62, "inf"])]
    spark.createDataFrame([(1, "t", 0, 0, None, json.dumps(records).encode())],
                          "message_id bigint, topic string, topic_partition int, topic_offset bigint, "
                          "produced_at timestamp, value binary").write.parquet(str(tmp_path / "feed_messages.parquet"))
    row = feed.outlier_fence_report(spark, str(tmp_path)).filter("column_name = 'bpm'").first()
    assert (row.n_values, row.lower, row.upper, row.n_low, row.n_high) == (4, None, None, 0, 0)
