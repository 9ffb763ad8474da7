"""Jobs over the reading history: profiling, ordering, packing into the hourly
feed, and backfill cleaning.

The history is large and its natural groups (hours, days) are few, so these
jobs avoid windows over whole groups: positions and running maxima use the
block-wise operators of ``vitalwash.operators.ordering``, and statistics are
combined map-side and broadcast back under adaptive execution's size check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwash.columns import CSV_NA_TOKENS, IQR_COLUMNS, MEASURES, READING_FIELDS, SENTINEL, TEXT_FIELDS
from vitalwash.functions.parsing import is_finite_number, is_present_number, lenient_date, whole_number
from vitalwash.operators.clean import clean_readings
from vitalwash.operators.ordering import ordinal, running_max_before
from vitalwash.operators.pack import pack_by_hour, pack_in_chunks, wire_record
from vitalwash.operators.quality import column_presence, drop_sparse_rows
from vitalwash.operators.stats import attach
from vitalwash.operators.subjects import heart_rate_trend, hourly_series, with_heart_rate_estimate
from vitalwash.operators.summaries import hour_summaries, period_fences
from vitalwash.operators.timeline import (
    distinct_hours,
    first_valid,
    normalize_date_hour,
    trim_leading,
    valid_time,
    with_valid_time,
)
from vitalwash.plans.readings import table_path
from vitalwash.profiles import SENTINEL_PROFILE
from vitalwash.session import cut_lineage, dropping_staged
from vitalwash.sources.connectors import kafka_sink
from vitalwash.sources.history import HISTORY_NUMERIC, parse_csv_lines, read_csv_lines, read_history
from vitalwash.sources.tables import append_run, default_table

HISTORY_ORDER = "row_index"
# Topic the hourly feed is published to.
FEED_TOPIC = "wearables.hourly"
CLEANED_COLUMNS = ["row_index", *READING_FIELDS, "time"]
DRAW_SEED = "vitalwash"
# Largest number of readings a packed chunk may carry.
CHUNK_RECORDS = 500
# Text of the messages that are sorted and published at a time.
STEP_BYTES = 1 << 30


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, "readings_history"))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a valid event hour."""
    return with_valid_time(history(spark, data_dir)).filter(F.col("time").isNotNull())


# Profiling ----------------------------------------------------------------------

def history_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows where it is present, total rows, and whether the 30%
    presence rule keeps it."""
    stats = column_presence(history(spark, data_dir), numeric=HISTORY_NUMERIC)
    return stats.withColumn("kept", F.col("present") >= F.lit(0.3) * F.col("total")).select(
        "column_name", F.col("present").cast("bigint"), F.col("total").cast("bigint"), "kept")


def select_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven reading fields in wire order."""
    return history(spark, data_dir).select(*READING_FIELDS)


def normalize_history_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed date and truncated hour per row."""
    return normalize_date_hour(history(spark, data_dir)).select("row_index", "date_value", "hour_value")


def first_reported_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest event hour with a value, per measure."""
    return first_valid(_timed(spark, data_dir), "time", MEASURES)


def distinct_history_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event hours with their reading counts and the hour count."""
    return distinct_hours(_timed(spark, data_dir), "time").select(
        "time", F.col("readings").cast("bigint"), F.col("n_hours").cast("bigint"))


# Ordering -----------------------------------------------------------------------

def trim_before_first_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at or after the first hour with calories."""
    return trim_leading(_timed(spark, data_dir), "time", "calories").select("row_index", "time")


def sort_history_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's gap-free position by date, hour (NULL last), row_index."""
    rows = normalize_date_hour(history(spark, data_dir)).select("row_index", "date_value", "hour_value")
    return ordinal(rows, ["date_value", "hour_value"], HISTORY_ORDER, out="position").select(
        "position", "row_index")


def history_row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free position of the trimmed rows in (time, row_index) order."""
    trimmed = trim_leading(_timed(spark, data_dir), "time", "calories").select("row_index", "time")
    return ordinal(trimmed, ["time"], HISTORY_ORDER, out="ordinal").select(
        "ordinal", "row_index", "time")


def late_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exported after a row with a later event hour."""
    rows = _timed(spark, data_dir).select("row_index", "time")
    led = running_max_before(rows, [], HISTORY_ORDER, "time", out="lead_time")
    return (
        led.filter(F.col("time") < F.col("lead_time"))
        .select("row_index", "time", "lead_time",
                F.expr("timestampdiff(HOUR, time, lead_time)").cast("bigint").alias("hours_behind"))
    )


# The hourly feed ----------------------------------------------------------------

def feed_rows(rows: DataFrame, *, numeric: tuple[str, ...] = HISTORY_NUMERIC,
              min_fraction: float = 0.3) -> DataFrame:
    """History rows ready to publish: sparse columns dropped first (a reading
    field under 30% present is an error), valid event hour, and the leading
    hours without calories trimmed.

    The column decision needs one small action.  The same single aggregate
    also finds the first hour with calories (calories, date and hour are
    required columns, so they survive the column rule or the job stops), so
    the trim becomes a filter on a literal and the table is read once for
    both decisions.
    """
    first_calories = F.min(F.when(is_present_number("calories"), valid_time()))
    presence = column_presence(rows, numeric=numeric, extra={"__first": first_calories})
    stats = presence.collect()
    keep = [r["column_name"] for r in stats if r["present"] >= min_fraction * r["total"]]
    missing = [c for c in READING_FIELDS if c not in keep]
    if missing:
        raise ValueError(f"required columns under {min_fraction:.0%} present: {missing}")
    first = stats[0]["__first"] if stats else None
    timed = with_valid_time(rows.select(*keep)).filter(F.col("time").isNotNull())
    if first is None:
        return timed.filter(F.lit(False))
    # The cutoff goes back as ISO text: a datetime literal would be read in
    # the Python process's time zone, while ``time`` has none.
    return timed.filter(F.col("time") >= F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"))


def prepare_feed(rows: DataFrame, *, order: tuple[str, ...] = (HISTORY_ORDER,),
                 numeric: tuple[str, ...] = HISTORY_NUMERIC,
                 max_records: int | None = None) -> DataFrame:
    """A history frame to hourly feed messages: sparse columns dropped, valid
    event hours, leading hours without calories trimmed, then one JSON
    message per hour (``time, record_count, value``), readings in ``order``.

    With ``max_records`` an hour is cut into consecutive messages of at most
    that many readings (``chunk`` numbers them; ``order`` must then be one
    unique integer column), which bounds every task at any scale.
    """
    kept = feed_rows(rows, numeric=numeric)
    if max_records is None:
        return pack_by_hour(kept, "time", list(order), wire_record())
    (order_col,) = order
    return pack_in_chunks(kept, "time", order_col, wire_record(), max_records=max_records)


def publish_history_feed(spark: SparkSession, data_dir: str, *, servers: str | None = None,
                         topic: str = FEED_TOPIC, fmt: str = "parquet",
                         path: str | None = None, max_records: int | None = None) -> DataFrame:
    """Hourly JSON messages of the history, published to ``topic`` in time
    order; returns the messages (time, record_count, value).

    ``max_records`` cuts large hours into several messages, numbered by
    ``chunk``, so that no task gathers a whole hour.

    The messages are staged once, then published: by default to a Parquet
    stand-in of the topic under the shared scratch root; pass
    ``fmt='kafka'`` and ``servers`` for a broker.
    """
    messages = cut_lineage(prepare_feed(history(spark, data_dir), max_records=max_records))
    _publish(spark, messages, servers, topic, fmt, path)
    return messages


def _publish(spark: SparkSession, messages: DataFrame, servers: str | None, topic: str,
             fmt: str, path: str | None) -> None:
    if fmt == "kafka":
        publish_feed(messages, servers, topic, fmt=fmt)
        return
    target = path or f"{default_table(spark, 'topics/' + topic)}/run={uuid.uuid4().hex}"
    publish_feed(messages, servers, topic, fmt=fmt, path=target)


def publish_feed(messages: DataFrame, servers: str | None, topic: str, *, fmt: str = "kafka",
                 partitions: int = 8, step_bytes: int = STEP_BYTES, mode: str = "append", **options: str) -> None:
    """Publish packed messages, one unkeyed record per hour, in time order.

    Hours go to the topic's ``partitions`` in turn.  One task writes all that a
    topic partition gets, sorted by hour, so consumers see every partition in
    time order, the only order a topic keeps.  A long or large history is
    published in steps, one after another, of consecutive hours with about
    ``step_bytes`` of text (at least one hour), which bounds what a task sorts.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    order = ["partition", "time", *(c for c in messages.columns if c == "chunk")]
    placed = messages.withColumn("partition", F.coalesce(F.pmod(hour, F.lit(partitions)), F.lit(0)).cast("int"))
    with dropping_staged(messages.sparkSession):
        for k, part in enumerate(_in_steps(placed, partitions, step_bytes)):
            ordered = part.repartition(partitions, "partition").sortWithinPartitions(*order)
            kafka_sink(ordered.select("value", "partition"), servers, topic, fmt=fmt,
                       mode="append" if k else mode, **options)


def _in_steps(messages: DataFrame, partitions: int, step_bytes: int) -> list[DataFrame]:
    """The messages cut by time into parts of about ``step_bytes``."""
    # The window runs over one row per hour.
    before = F.sum("bytes").over(Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1))
    hours = messages.groupBy("time").agg(F.sum(F.octet_length("value")).alias("bytes"))
    steps = cut_lineage(hours.select("time", F.floor(F.coalesce(before, F.lit(0)) / F.lit(step_bytes)).alias("step")))
    found = [r["step"] for r in steps.select("step").distinct().sort("step").collect()]
    if len(found) < 2:
        return [messages]
    stepped = attach(messages, steps, ["time"], staged=False).repartition(len(found) * partitions, "time")
    staged = cut_lineage(stepped, folders=["step"])
    return [staged.filter(F.col("step") == k) for k in found]


def pack_history_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly messages of at most 500 readings, for every valid row."""
    return pack_in_chunks(_timed(spark, data_dir), "time", HISTORY_ORDER, wire_record(),
                          max_records=CHUNK_RECORDS)


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the raw CSV export lines."""
    return parse_csv_lines(read_csv_lines(spark, table_path(data_dir, "history_csv_lines")))


def publish_csv_export_feed(spark: SparkSession, data_dir: str, *, servers: str | None = None,
                            topic: str = FEED_TOPIC, fmt: str = "parquet",
                            path: str | None = None) -> DataFrame:
    """CSV export lines to hourly JSON messages, readings ordered by file,
    saved index and line, published to ``topic`` like
    ``publish_history_feed``; returns the messages."""
    parsed = parse_csv_lines(read_csv_lines(spark, table_path(data_dir, "history_csv_lines")),
                             keep_date_text=True)
    as_text = parsed.withColumn("date", F.col("date_text")).drop("date_text")
    rows = feed_rows(cut_lineage(as_text), numeric=("row_index", *MEASURES, "hour"))
    messages = cut_lineage(pack_by_hour(rows, "time", ["file_name", "row_index", "line_no"],
                                        wire_record()))
    _publish(spark, messages, servers, topic, fmt, path)
    return messages


# Backfill cleaning --------------------------------------------------------------

def carried_by_feed(rows: DataFrame) -> DataFrame:
    """History rows as the hourly feed carries them to the cleaner: hour as a
    whole number, missing numbers NULL, missing text the sentinel, steps a
    whole number, date typed from its text."""
    numbers = {c: F.when(is_present_number(c), F.col(c)) for c in MEASURES}
    numbers["steps"] = whole_number(numbers["steps"])
    return rows.withColumns({
        **numbers,
        **{c: F.coalesce(F.col(c), F.lit(SENTINEL)) for c in TEXT_FIELDS},
        "hour": F.col("hour").try_cast("int").cast("double"),
        "date": lenient_date("date"),
    }).select(*CLEANED_COLUMNS)


def cleanable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's readings as the cleaner gets them, before any statistics."""
    return drop_sparse_rows(carried_by_feed(feed_rows(history(spark, data_dir))))


def clean_history(spark: SparkSession, data_dir: str, scope: str, *, exact: bool = True) -> DataFrame:
    """Backfill cleaning of the published history with ``scope`` ('date' or
    'time') as the statistics scope."""
    return clean_readings(cut_lineage(cleanable(spark, data_dir)), SENTINEL_PROFILE, [scope], exact=exact, seed=DRAW_SEED,
                          null_safe=False).select(*CLEANED_COLUMNS)


def clean_history_daily(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Backfill with each calendar day as the scope (exact quartiles), written
    to ``table``; returns the rows written."""
    with dropping_staged(spark):
        return append_run(clean_history(spark, data_dir, "date", exact=True),
                          table or default_table(spark, "history-daily"))


def clean_history_hourly(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Backfill with each event hour as the scope (exact quartiles), written
    to ``table``; returns the rows written."""
    with dropping_staged(spark):
        return append_run(clean_history(spark, data_dir, "time", exact=True),
                          table or default_table(spark, "history-hourly"))


def clean_history_hourly_approx(spark: SparkSession, data_dir: str, *,
                                table: str | None = None) -> DataFrame:
    """Backfill per event hour with quartiles within 1% rank error, written to
    ``table``; returns the rows written."""
    with dropping_staged(spark):
        return append_run(clean_history(spark, data_dir, "time", exact=False),
                          table or default_table(spark, "history-hourly-approx"))


def history_fences_by_period(spark: SparkSession, data_dir: str, *, summaries: str | None = None) -> DataFrame:
    """Outlier fences of every day and month and of the whole history.

    One small summary per event hour and measure goes to the table
    ``summaries``; all periods are derived from those alone.
    """
    stored = append_run(hour_summaries(cleanable(spark, data_dir), IQR_COLUMNS),
                        summaries or default_table(spark, "hour-summaries"))
    return period_fences(stored)


# Subjects -----------------------------------------------------------------------

def _known_subject():
    return F.col("id").isNotNull() & (F.col("id") != "")


def subject_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's history as an hourly series, gaps filled from its own
    neighbouring readings."""
    return hourly_series(_timed(spark, data_dir).filter(_known_subject()))


def subject_heart_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's heart rate over the last week against the four weeks before."""
    rows = normalize_date_hour(history(spark, data_dir)).filter(
        _known_subject() & F.col("date_value").isNotNull() & is_finite_number("bpm"))
    return heart_rate_trend(rows.select("id", F.col("date_value").alias("date"), "bpm"))


def estimate_missing_heart_rate(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """An estimate of every reading's heart rate, learned from other dates.  The
    history, with missing heart rates replaced by their estimates and the
    measured ones as ``measured_bpm``, is written to ``table``."""
    with dropping_staged(spark):
        found = with_heart_rate_estimate(history(spark, data_dir))
        measured = F.when(is_finite_number("bpm"), F.col("bpm"))
        written = append_run(found.withColumns({"measured_bpm": measured, "bpm": F.coalesce(measured, "estimate")}),
                             table or default_table(spark, "history-estimated"))
    return written.select("row_index", F.col("measured_bpm").alias("bpm"), "estimate")


# Merging exports ----------------------------------------------------------------

def same_form(rows: DataFrame) -> DataFrame:
    """History rows in the form of parsed exports: missing numbers and the
    missing-value tokens are NULL, dates are typed."""
    numbers = {c: F.when(is_present_number(c), F.col(c)) for c in (*MEASURES, "hour")}
    texts = {c: F.when(~F.col(c).isin(*CSV_NA_TOKENS), F.col(c)) for c in TEXT_FIELDS}
    return rows.withColumns({**numbers, **texts, "date": lenient_date("date")}).select(*READING_FIELDS)


def merge_readings(history_rows: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Both inputs' readings, each once, with the number of rows of each input
    that hold it.  Readings are the same when all fields are, NULL equal to
    NULL; this is a grouping, so repeated rows combine before the shuffle."""
    both = (history_rows.select(*READING_FIELDS, F.lit(1).alias("h"), F.lit(0).alias("e"))
            .unionByName(export_rows.select(*READING_FIELDS, F.lit(0).alias("h"), F.lit(1).alias("e"))))
    return both.groupBy(*READING_FIELDS).agg(F.sum("h").alias("history_rows"), F.sum("e").alias("csv_rows"))


def merge_exports_into_history(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """The history and the CSV exports as one table without repeated readings,
    written to ``table``; returns the rows written."""
    merged = merge_readings(same_form(history(spark, data_dir)), read_history_csv(spark, data_dir))
    return append_run(merged, table or default_table(spark, "history-merged"))


def write_table(df: DataFrame, path: str, *, mode: str = "append", fmt: str = "parquet") -> None:
    """Write a job's result to a table folder (append by default)."""
    df.write.format(fmt).mode(mode).save(path)


def feed_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event hours the history and the feed disagree on: hours the history
    holds (valid time, after the leading trim, as the publisher would send
    them) that no feed reading carries, and feed hours absent from the
    history.  One row per such hour: time, history_readings,
    feed_readings (0 on the missing side) and missing_from ('feed' or
    'history').

    Both sides are first reduced to one row per hour, so the full outer join
    runs over hour tables whose size depends on the time span, not the rows.
    """
    from vitalwash.plans.readings import feed, readings

    sent = trim_leading(_timed(spark, data_dir), "time", "calories").groupBy("time").agg(
        F.count(F.lit(1)).alias("history_readings"))
    got = (readings(feed(spark, data_dir), keep=["message_id"]).filter(F.col("time").isNotNull())
           .groupBy("time").agg(F.count(F.lit(1)).alias("feed_readings")))
    both = sent.join(got, "time", "full_outer")
    return (both.filter(F.col("history_readings").isNull() | F.col("feed_readings").isNull())
            .select("time",
                    F.coalesce("history_readings", F.lit(0)).alias("history_readings"),
                    F.coalesce("feed_readings", F.lit(0)).alias("feed_readings"),
                    F.when(F.col("feed_readings").isNull(), "feed").otherwise("history")
                    .alias("missing_from")))
