"""Small mergeable summaries of event hours.

An hour's summary is a sketch of its values: a sample of bounded size that
keeps ranks.  Sketches merge, so the fences of a day, a month or the whole
history come from stored summaries without reading a reading again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch.  At 1000 its typical rank error is near 0.15% of the values, and a sketch takes up to about
#: 25 KB however many values it has seen.
SKETCH_SIZE = 1000


def hour_summaries(rows: DataFrame, cols: Sequence[str], *, time: str = "time", size: int = SKETCH_SIZE) -> DataFrame:
    """One row per event hour and column: ``n_values`` and the ``sketch``."""
    aggs = [a for c in cols for a in (F.count(c).alias(f"__n_{c}"),
                                      F.kll_sketch_agg_double(F.col(c), F.lit(size)).alias(f"__s_{c}"))]
    stack = ", ".join(f"'{c}', `__n_{c}`, `__s_{c}`" for c in cols)
    return rows.groupBy(F.col(time).alias("time")).agg(*aggs).selectExpr(
        "time", f"stack({len(cols)}, {stack}) AS (column_name, n_values, sketch)")


def period_fences(summaries: DataFrame, *, k: float = 3.0, size: int = SKETCH_SIZE) -> DataFrame:
    """Quartiles and outlier fences of every day, every month and the whole
    time (``period``, ``start``), from hour summaries alone.

    Quartiles are values of the period.  Periods without values have NULL
    fences, as have those with an infinite quartile.
    """
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("time").cast("date").alias("start")),
        F.struct(F.lit("month").alias("period"), F.trunc("time", "month").alias("start")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start")))
    merged = (summaries.withColumn("p", F.explode(periods)).groupBy("p.period", "p.start", "column_name")
              .agg(F.sum("n_values").alias("n_values"),
                   F.kll_merge_agg_double(F.col("sketch"), F.lit(size)).alias("sketch")))
    quartiles = {name: F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))
                 for name, rank in (("q1", 0.25), ("q3", 0.75))}
    q1, q3 = F.col("q1"), F.col("q3")
    finite = (F.abs(q1) < float("inf")) & (F.abs(q3) < float("inf"))
    return merged.withColumns(quartiles).select(
        "period", "start", "column_name", "n_values", "q1", "q3",
        F.when(finite, q1 - k * (q3 - q1)).alias("lower"), F.when(finite, q3 + k * (q3 - q1)).alias("upper"))
