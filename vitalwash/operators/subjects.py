"""Time series of single subjects, and what their readings tell about each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwash.columns import CATEGORY_COLUMNS, MEASURES
from vitalwash.functions.parsing import is_finite_number
from vitalwash.operators.stats import attach

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
#: Longest time between two readings that a gap is filled across, in hours.
LONGEST_GAP = 24
#: Heart rates are limited to this range before means are taken, so that broken readings weigh little.
PLAUSIBLE = (30, 220)


def hourly_series(rows: DataFrame, order: str = "row_index") -> DataFrame:
    """One row per subject and hour from readings with ``id`` and ``time``.

    Hours between two readings at most ``LONGEST_GAP`` apart are added.  Measures
    are the hour's means; a missing one lies on the line between the nearest
    hours that have it, if those are no further apart.  Categories are the last
    known ones.  Readings are first combined per subject and hour, so windows run
    over hours, of which even the busiest subject has few.
    """
    # Numbers alone are combined in a hash table; a text among the aggregates would have all readings sorted.
    # So the categories are keys at first.
    finite = {c: F.when(is_finite_number(c), F.col(c)) for c in MEASURES}
    alike = rows.withColumn("h", F.expr(f"timestampdiff(HOUR, {_EPOCH}, time)")).groupBy(
        "id", "h", *CATEGORY_COLUMNS).agg(
        F.count(F.lit(1)).alias("readings"), F.max(order).alias("latest"),
        *[f(v).alias(f"__{part}_{c}") for c, v in finite.items() for part, f in (("sum", F.sum), ("n", F.count))])
    hours = alike.groupBy("id", "h").agg(
        F.sum("readings").alias("readings"),
        *[F.try_divide(F.sum(f"__sum_{c}"), F.sum(f"__n_{c}")).alias(c) for c in MEASURES],
        *[F.max_by(c, F.when(F.col(c) != "", F.col("latest"))).alias(c) for c in CATEGORY_COLUMNS])
    past = Window.partitionBy("id").orderBy("h")
    after = F.lead("h").over(past)
    own = F.col("h") == F.col("seen")
    every = (hours.withColumn("last", F.when(after - F.col("h") <= LONGEST_GAP, after - 1).otherwise(F.col("h")))
             .withColumnRenamed("h", "seen").withColumn("h", F.explode(F.sequence("seen", "last")))
             .withColumns({"readings": F.when(own, F.col("readings")).otherwise(0)}
                          | {c: F.when(own, F.col(c)) for c in (*MEASURES, *CATEGORY_COLUMNS)}))
    # Looking ahead is looking back in the opposite order, which takes one pass.
    future = Window.partitionBy("id").orderBy(F.desc("h"))
    known = {c: F.when(F.col(c).isNotNull(), F.struct("h", F.col(c).alias("v"))) for c in MEASURES}
    found = every.withColumns({f"__{c}_{side}": F.last(v, True).over(w) for c, v in known.items()
                               for side, w in (("a", past), ("b", future))}
                              | {f"__{c}": F.last(c, True).over(past) for c in CATEGORY_COLUMNS})

    def between(c: str) -> Column:
        a, b = F.col(f"__{c}_a"), F.col(f"__{c}_b")
        share = (F.col("h") - a["h"]) / F.nullif(b["h"] - a["h"], F.lit(0))
        return F.coalesce(F.col(c), F.when(b["h"] - a["h"] <= LONGEST_GAP, a["v"] + (b["v"] - a["v"]) * share))

    return found.select("id", F.expr(f"timestampadd(HOUR, h, {_EPOCH})").alias("time"), "readings",
                        *[between(c).alias(c) for c in MEASURES],
                        *[F.col(f"__{c}").alias(c) for c in ("age", "gender", "bmi")])


def heart_rate_trend(rows: DataFrame, *, recent: int = 7, earlier: int = 28) -> DataFrame:
    """Per subject and ``date``: the day's median heart rate, its mean over the
    last ``recent`` days and over the ``earlier`` days before, and their ratio.
    Days are calendar days; windows run over one row per subject and day."""
    days = rows.groupBy("id", "date").agg(F.median("bpm").alias("day_bpm"))
    by = Window.partitionBy("id").orderBy(F.unix_date("date"))
    week, before = by.rangeBetween(1 - recent, 0), by.rangeBetween(1 - recent - earlier, -recent)
    found = days.select("id", "date", "day_bpm", F.avg("day_bpm").over(week).alias("week_bpm"),
                        F.count("day_bpm").over(week).alias("week_days"), F.avg("day_bpm").over(before).alias("before_bpm"),
                        F.count("day_bpm").over(before).alias("before_days"))
    return found.withColumn("ratio", F.try_divide("week_bpm", "before_bpm"))


def with_heart_rate_estimate(rows: DataFrame, date: str = "date", hour: str = "hour") -> DataFrame:
    """Add ``estimate``, a heart rate learned from the readings of other dates.

    It is the mean of the reading's hour, moved by how the subject's mean differs
    from that of all; the fewer readings a subject has, the less.  Each mean is a
    total less the date's own part, in exact decimals, so the date's own heart
    rates change nothing.  Without any heart rate on other dates it is 0.
    """
    value = F.greatest(F.least(F.col("bpm"), F.lit(float(PLAUSIBLE[1]))), F.lit(float(PLAUSIBLE[0])))
    exact = F.when(is_finite_number("bpm"), value.cast("decimal(9,6)"))
    whole = F.when((F.col(hour) > -1) & (F.col(hour) < 24), F.col(hour).try_cast("int"))
    out = rows.withColumns({"__bpm": exact, "__hour": whole})
    for name, key in (("all", []), ("hour", ["__hour"]), ("id", ["id"])):
        own = out.groupBy(date, *key).agg(F.sum("__bpm").alias("s"), F.count("__bpm").alias("n"))
        # One row per date and key: the totals of a key are combined before they meet.
        totals = own.groupBy(*key).agg(F.sum("s").alias("ts"), F.sum("n").alias("tn"))
        joined = attach(own, totals, key, staged=False) if key else own.crossJoin(F.broadcast(totals))
        others = joined.select(date, *key, (F.coalesce("ts", F.lit(0)) - F.coalesce("s", F.lit(0))).cast("double")
                               .alias(f"__s_{name}"), (F.col("tn") - F.col("n")).alias(f"__n_{name}"))
        out = attach(out, others, [date, *key])
    mean = {name: F.try_divide(f"__s_{name}", f"__n_{name}") for name in ("all", "hour", "id")}
    trust = F.col("__n_id") / (F.col("__n_id") + 10)
    moved = F.when(F.col("id").isNotNull(), trust * (mean["id"] - mean["all"]))
    estimate = F.coalesce(mean["hour"], mean["all"], F.lit(0.0)) + F.coalesce(moved, F.lit(0.0))
    return out.select(*rows.columns, estimate.alias("estimate"))
