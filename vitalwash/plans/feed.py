"""Jobs over the message feed: decoding, per-message statistics, cleaning and
feed health reports.

Every message is its own statistics scope unless a job says otherwise, as
when one message arrives per trigger of the stream.  Messages are small and
many, so the per-message jobs hash-partition the raw messages by
``message_id`` once, before decoding, and compute every statistic with window
aggregates inside that partitioning: one exchange, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.columns import CATEGORY_COLUMNS, IQR_COLUMNS, MEASURES, READING_FIELDS, SENTINEL
from vitalwash.operators import feed_audit
from vitalwash.operators.casting import blank_to_null
from vitalwash.operators.clean import (
    clean_readings,
    clip_iqr,
    clip_outliers,
    clip_sigma,
    impute_mean,
    impute_mode,
    impute_random_category,
    replace_sentinel,
    with_fences,
)
from vitalwash.operators.inventory import field_inventory
from vitalwash.operators.quality import drop_sparse_rows, require_keys
from vitalwash.operators.stats import (
    category_counts,
    category_modes,
    column_means,
    distinct_values,
    mean_stddev,
    quartiles,
    top_values,
)
from vitalwash.plans.readings import (
    MESSAGE_KEY,
    by_message,
    feed,
    feed_by_message,
    flagged_records,
    readings,
    typed_records,
)
from vitalwash.profiles import BLANK_PROFILE, SENTINEL_PROFILE
from vitalwash.session import cut_lineage, setting
from vitalwash.sources.tables import append_run, default_table

BY = list(MESSAGE_KEY)
TYPED_COLUMNS = ["message_id", "record_no", *READING_FIELDS]
READING_COLUMNS = TYPED_COLUMNS + ["time"]
# Seed of the per-message category draw; a rerun draws the same values.
DRAW_SEED = "vitalwash"


def _readings(spark: SparkSession, data_dir: str, *, blank: bool = False) -> DataFrame:
    """Readings partitioned by message (see ``feed_by_message``)."""
    return readings(feed_by_message(spark, data_dir), blank_is_missing=blank, keep=["message_id"])



# Decoding and typing ------------------------------------------------------------

def decode_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON array element of every message, fields as text."""
    from vitalwash.operators.decode import decode_messages

    return decode_messages(feed(spark, data_dir), ["message_id"])


def cast_reading_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with lenient types (bad text becomes NULL)."""
    return typed_records(feed(spark, data_dir)).select(*TYPED_COLUMNS)


def blank_categories_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with exactly-empty gender, age and bmi set to NULL."""
    return blank_to_null(typed_records(feed(spark, data_dir))).select(*TYPED_COLUMNS)


def drop_sparse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with at least five of the eleven fields present."""
    return drop_sparse_rows(typed_records(feed(spark, data_dir))).select(*TYPED_COLUMNS)


def require_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that also have id, date and hour."""
    return require_keys(drop_sparse_rows(typed_records(feed(spark, data_dir)))).select(*TYPED_COLUMNS)


def derive_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered readings with their event hour (``time``)."""
    return _readings(spark, data_dir).select(*READING_COLUMNS)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: decoded rows and rows that pass the filters (0 and 0 when
    the message gives none), the empty-batch guard of the stream."""
    messages = feed_by_message(spark, data_dir)
    counts = flagged_records(messages).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~F.col("__sparse") & ~F.col("__nokey"), 1)).alias("rows"))
    return messages.select("message_id", "topic").join(counts, "message_id", "left").select(
        "message_id", "topic",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# Per-message statistics ---------------------------------------------------------

def exact_quartiles_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Q1/Q3 of calories, distance and steps per message."""
    return quartiles(_readings(spark, data_dir), IQR_COLUMNS, BY, exact=True)


def approx_quartiles_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1/Q3 at 1% rank error per message."""
    return quartiles(_readings(spark, data_dir), IQR_COLUMNS, BY, exact=False)


def bpm_mean_stddev_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate mean, sample deviation and 3-sigma fences per message."""
    return mean_stddev(_readings(spark, data_dir), "bpm", BY, k=3.0)


def measure_means_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the five measures per message, 0 where a measure has none."""
    return column_means(_readings(spark, data_dir), MEASURES, BY)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each gender, age and bmi value per message, NULL included."""
    return category_counts(_readings(spark, data_dir), CATEGORY_COLUMNS, BY)


def category_modes_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent gender, age and bmi per message, missing values voting."""
    counts = category_counts(_readings(spark, data_dir), CATEGORY_COLUMNS, BY)
    return category_modes(counts, CATEGORY_COLUMNS, BY, count_missing=True,
                          fallbacks=SENTINEL_PROFILE.fallbacks)


def category_modes_present_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent present gender, age and bmi per message."""
    counts = category_counts(_readings(spark, data_dir), CATEGORY_COLUMNS, BY)
    return category_modes(counts, CATEGORY_COLUMNS, BY, count_missing=False,
                          fallbacks=SENTINEL_PROFILE.fallbacks)


def distinct_bmi_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed bmi values per message (the draw's pool)."""
    counts = category_counts(_readings(spark, data_dir), ["bmi"], BY)
    return distinct_values(counts, "bmi")


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent values of each category per message."""
    return top_values(category_counts(_readings(spark, data_dir), CATEGORY_COLUMNS, BY), BY, k=3)


def outlier_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message and measure: fences and how many values each capped."""
    rows = _readings(spark, data_dir)
    cols = list(IQR_COLUMNS) + ["bpm"]
    joined = with_fences(rows, BY, IQR_COLUMNS, ["bpm"], exact=True, bounded=True)
    # An infinite value leaves fences undefined, and the cleaner then caps nothing.
    fences = [f"__{side}_{c}" for c in cols for side in ("lo", "hi")]
    joined = joined.withColumns({f: F.when(~F.isnan(f), F.col(f)) for f in fences})
    counted = joined.groupBy(*BY).agg(
        *[F.first(f"__{p}_{c}").alias(f"__{p}_{c}") for c in cols for p in ("n", "lo", "hi")],
        *[F.count(F.when(F.col(c) < F.col(f"__lo_{c}"), 1)).alias(f"__low_{c}") for c in cols],
        *[F.count(F.when(F.col(c) > F.col(f"__hi_{c}"), 1)).alias(f"__high_{c}") for c in cols],
    )
    stack = ", ".join(
        f"'{c}', `__n_{c}`, `__lo_{c}`, `__hi_{c}`, `__low_{c}`, `__high_{c}`" for c in cols)
    return counted.selectExpr(
        "message_id",
        f"stack({len(cols)}, {stack}) AS (column_name, n_values, lower, upper, n_low, n_high)")


# Single cleaning steps ----------------------------------------------------------

def clip_iqr_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories, distance and steps capped to 3 IQR beyond exact quartiles."""
    rows = _readings(spark, data_dir)
    return clip_iqr(rows, IQR_COLUMNS, BY, k=3.0, exact=True, null_safe=False, bounded=True).select(*READING_COLUMNS)


def clip_iqr_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``clip_iqr_measures`` with quartiles at 1% rank error."""
    rows = _readings(spark, data_dir)
    return clip_iqr(rows, IQR_COLUMNS, BY, k=3.0, exact=False, null_safe=False, bounded=True).select(*READING_COLUMNS)


def clip_bpm_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate capped to 3 sample deviations around its message mean."""
    rows = _readings(spark, data_dir)
    return clip_sigma(rows, ["bpm"], BY, k=3.0, null_safe=False, bounded=True).select(*READING_COLUMNS)


def clip_outliers_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both caps in one step, fences from the uncapped values."""
    rows = _readings(spark, data_dir)
    return clip_outliers(rows, IQR_COLUMNS, ["bpm"], BY, exact=True, bounded=True,
                         null_safe=False).select(*READING_COLUMNS)


def impute_bmi_sentinel_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bmi sentinel replaced by one observed category per message."""
    rows = _readings(spark, data_dir)
    return impute_random_category(rows, "bmi", BY, replaces="sentinel", seed=DRAW_SEED,
                                  bounded=True, null_safe=False).select(*READING_COLUMNS)


def impute_bmi_null_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank categories to NULL, then NULL bmi drawn from all distinct values."""
    rows = blank_to_null(_readings(spark, data_dir))
    return impute_random_category(rows, "bmi", BY, replaces="null", seed=DRAW_SEED,
                                  bounded=True, null_safe=False).select(*READING_COLUMNS)


def impute_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caps, then NULL measures filled with the capped message mean (else 0)."""
    rows = _readings(spark, data_dir)
    capped = clip_outliers(rows, IQR_COLUMNS, ["bpm"], BY, exact=True, bounded=True,
                           null_safe=False)
    return impute_mean(capped, MEASURES, BY, null_safe=False, bounded=True).select(*READING_COLUMNS)


def impute_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL gender and age filled with the message mode (missing values vote)."""
    rows = _readings(spark, data_dir)
    return impute_mode(rows, ["gender", "age"], BY, fallbacks=SENTINEL_PROFILE.fallbacks,
                       count_missing=True, bounded=True, null_safe=False).select(*READING_COLUMNS)


def replace_category_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentinel in gender and age replaced by the same message mode."""
    rows = _readings(spark, data_dir)
    return replace_sentinel(rows, ["gender", "age"], BY, fallbacks=SENTINEL_PROFILE.fallbacks,
                            token=SENTINEL, bounded=True, null_safe=False).select(*READING_COLUMNS)


# Whole cleaning -----------------------------------------------------------------

def clean_feed(messages: DataFrame, *, blank: bool = False, exact: bool = True,
               seed: str = DRAW_SEED) -> DataFrame:
    """Clean every message of a feed frame on its own (batch or micro-batch)."""
    profile = BLANK_PROFILE if blank else SENTINEL_PROFILE
    rows = readings(by_message(messages), blank_is_missing=blank, keep=["message_id"])
    return clean_readings(rows, profile, BY, exact=exact, seed=seed, bounded=True,
                          null_safe=False).select(*READING_COLUMNS)


def clean_feed_batch_exact(spark: SparkSession, data_dir: str, *,
                           table: str | None = None) -> DataFrame:
    """The main cleaning over the whole feed in batch, exact quartiles,
    appended to the readings ``table``; returns the rows appended."""
    cleaned = clean_feed(feed(spark, data_dir), blank=False, exact=True)
    return append_run(cleaned, table or default_table(spark, "readings"))


def clean_feed_batch_blank_exact(spark: SparkSession, data_dir: str, *,
                                 table: str | None = None) -> DataFrame:
    """The blank-profile cleaning over the whole feed in batch, exact
    quartiles, appended to the readings ``table``; returns the rows appended."""
    cleaned = clean_feed(feed(spark, data_dir), blank=True, exact=True)
    return append_run(cleaned, table or default_table(spark, "readings-blank"))


def clean_feed_by_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main cleaning with each event hour (NULL hour included) as scope.

    Hours are few and large, so statistics combine map-side and are broadcast
    back under adaptive execution's size check.
    """
    rows = cut_lineage(readings(feed(spark, data_dir), keep=["message_id"]))
    return clean_readings(rows, SENTINEL_PROFILE, ["time"], exact=True, seed=DRAW_SEED,
                          null_safe=True).select(*READING_COLUMNS)


def cleaning_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message and column: values the main cleaning capped and filled.

    The input values travel through the cleaning as extra columns, so no join
    of input and output is needed.
    """
    cols = ["temperature", "calories", "distance", "bpm", "steps", "age", "gender", "bmi"]
    rows = _readings(spark, data_dir).withColumns({f"__in_{c}": F.col(c) for c in cols})
    cleaned = clean_readings(rows, SENTINEL_PROFILE, BY, exact=True, seed=DRAW_SEED,
                             bounded=True, null_safe=False)
    aggs = []
    for c in cols:
        before, after = F.col(f"__in_{c}"), F.col(c)
        changed = ~before.eqNullSafe(after)
        missing = before.isNull() | (before.cast("string") == F.lit(SENTINEL))
        aggs.append(F.count(F.when(before.isNotNull() & ~missing & changed, 1)).alias(f"__cap_{c}"))
        aggs.append(F.count(F.when(missing & changed, 1)).alias(f"__fill_{c}"))
    per_msg = cleaned.groupBy(*BY).agg(*aggs)
    stack = ", ".join(f"'{c}', `__cap_{c}`, `__fill_{c}`" for c in cols)
    return per_msg.selectExpr("message_id",
                              f"stack({len(cols)}, {stack}) AS (column_name, n_capped, n_filled)")


# Feed health --------------------------------------------------------------------

def quarantine_unparsed_messages(spark: SparkSession, data_dir: str, *,
                                 table: str | None = None) -> DataFrame:
    """Messages giving no readings at all, with the reason, written to their
    own quarantine ``table``; returns the rows written."""
    return append_run(feed_audit.quarantine(feed(spark, data_dir)),
                      table or default_table(spark, "quarantine"))


def dedupe_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per topic and identical payload, with the copy count."""
    return feed_audit.dedupe_resent(feed(spark, data_dir))


def late_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving after a later event hour in their topic partition."""
    messages = feed_by_message(spark, data_dir)
    return feed_audit.late_messages(messages, readings(messages, keep=["message_id"]))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: rows received, dropped by each rule, and missing markers."""
    messages = feed_by_message(spark, data_dir)
    counts = feed_audit.quality_counts(flagged_records(messages))
    names = ["raw_rows", "dropped_sparse", "dropped_keys", "kept_rows", "null_time",
             "null_values", "sentinel_values", "empty_values"]
    return messages.select("message_id").join(counts, "message_id", "left").select(
        "message_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def duplicate_subject_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject-hours holding more than one reading."""
    return feed_audit.duplicate_subject_hours(readings(feed(spark, data_dir), keep=["message_id"]))


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: messages, topics, readings, subjects, production span."""
    return feed_audit.hourly_coverage(
        readings(feed_by_message(spark, data_dir), keep=["message_id", "topic", "produced_at"]))


def feed_field_inventory(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Every field the producers really send, by topic and JSON type, written to
    ``table``: shows data that the reading schema loses."""
    with setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        return append_run(field_inventory(feed(spark, data_dir)), table or default_table(spark, "field-inventory"))


# Roll-ups ------------------------------------------------------------------------

def subject_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and reading date, over the cleaned feed: readings, distinct
    event hours, mean and peak heart rate, mean temperature deviation, and
    total steps, distance and calories; the daily view a dashboard reads.
    Messages sent again count once, and readings without a subject are left out.

    A grouped aggregate on (id, date), combined map-side, so a subject that
    reports far more often than others never gathers its rows in one task.
    """
    cleaned = clean_feed(feed_audit.dedupe_resent(feed(spark, data_dir)), blank=False, exact=True)
    return cleaned.filter(F.col("id") != SENTINEL).groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("time").alias("hours"),
        F.avg("bpm").alias("mean_bpm"),
        F.max("bpm").alias("max_bpm"),
        F.avg("temperature").alias("mean_temperature"),
        F.sum("steps").alias("steps"),
        F.sum("distance").alias("distance"),
        F.sum("calories").alias("calories"),
    )
