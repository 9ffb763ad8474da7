"""Per-scope statistics of readings.

A *scope* (``by``) is the set of rows whose values are pooled: one message,
one event hour, one day or one micro-batch.  The tables here are ordinary
Spark aggregates grouped by the scope columns, computed partially on the map
side and merged after the shuffle; ``attach`` joins them back to the rows.
They are never collected to the driver.  (``vitalwash.operators.clean``
computes the same statistics as window aggregates for small scopes.)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwash.columns import CATEGORY_COLUMNS, SENTINEL
from vitalwash.session import cut_lineage

# Accuracy of the approximate quartiles.  The cleaner promises a rank within 1%
# of the count from the exact quartile; Spark's 1/accuracy bound is not strict
# for every small scope at accuracy 100, so the sketch keeps ten times more
# detail (still a fixed-size buffer per scope).
APPROX_ACCURACY = 1000


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str], *,
           null_safe: bool = True, small: bool = False, staged: bool = True) -> DataFrame:
    """Left-join per-scope ``stats`` (one row per ``by`` value) onto ``df``.

    ``null_safe`` makes NULL scope keys match each other (a NULL event hour is
    a scope of its own).  ``small=True`` is for statistics whose row count is
    proven tiny (the whole-frame scope has exactly one row) and broadcasts
    them.  Others are written as a table first, so that their size is known
    when the join is planned: up to ``spark.sql.autoBroadcastJoinThreshold``
    they are broadcast and the rows stay where they are; beyond it the join is
    a sort-merge join with skew splitting.  ``staged=False`` leaves that out, for
    joins of two statistics tables.
    """
    by = list(by)
    if staged and not small:
        stats = cut_lineage(stats)
    if not null_safe:
        side = F.broadcast(stats) if small else stats
        return df.join(side, on=by, how="left")
    renamed = {k: f"__key_{k}" for k in by}
    side = stats.withColumnsRenamed(renamed)
    if small:
        side = F.broadcast(side)
    cond = [df[k].eqNullSafe(side[renamed[k]]) for k in by]
    return df.join(side, on=cond, how="left").drop(*renamed.values())


def count_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row count per scope."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def quartile_columns(col: str, exact: bool, accuracy: int = APPROX_ACCURACY) -> list[Column]:
    """Aggregate expressions ``__q1_<col>`` and ``__q3_<col>``.

    Exact quartiles are ``percentile_disc``: the smallest value with at least
    25% / 75% of the non-NULL values at or below it, always a data value.
    Approximate ones use the Greenwald-Khanna sketch of ``percentile_approx``
    at rank error ``1/accuracy`` and are also data values.
    """
    if exact:
        return [
            F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY `{col}`)").alias(f"__q1_{col}"),
            F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY `{col}`)").alias(f"__q3_{col}"),
        ]
    return [F.percentile_approx(F.col(col), [0.25, 0.75], accuracy).alias(f"__qa_{col}")]


def _finish_quartiles(df: DataFrame, cols: Sequence[str], exact: bool) -> DataFrame:
    if exact:
        return df
    return df.withColumns({
        **{f"__q1_{c}": F.col(f"__qa_{c}")[0].cast("double") for c in cols},
        **{f"__q3_{c}": F.col(f"__qa_{c}")[1].cast("double") for c in cols},
    }).drop(*[f"__qa_{c}" for c in cols])


def quartiles(df: DataFrame, cols: Sequence[str], by: Sequence[str],
              exact: bool = False) -> DataFrame:
    """Long form: one row per scope and column with n_values, q1, q3."""
    aggs = [F.count(c).alias(f"__n_{c}") for c in cols]
    for c in cols:
        aggs += quartile_columns(c, exact)
    wide = _finish_quartiles(df.groupBy(*by).agg(*aggs), cols, exact)
    stack = ", ".join(f"'{c}', `__n_{c}`, `__q1_{c}`, `__q3_{c}`" for c in cols)
    return wide.selectExpr(*[f"`{k}`" for k in by],
                           f"stack({len(cols)}, {stack}) AS (column_name, n_values, q1, q3)")


def mean_stddev(df: DataFrame, col: str, by: Sequence[str], k: float = 3.0) -> DataFrame:
    """n_values, mean, sample standard deviation and the k-sigma fences."""
    out = df.groupBy(*by).agg(
        F.count(col).alias("n_values"),
        F.avg(col).alias(f"{col}_mean"),
        F.stddev_samp(col).alias(f"{col}_stddev"),
    )
    m, s = F.col(f"{col}_mean"), F.col(f"{col}_stddev")
    return out.withColumns({"lower": m - F.lit(k) * s, "upper": m + F.lit(k) * s})


def column_means(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                 default: float = 0.0) -> DataFrame:
    """Mean of each column per scope; ``default`` where a column has no value."""
    return df.groupBy(*by).agg(
        *[F.coalesce(F.avg(c), F.lit(float(default))).alias(c) for c in cols])


def category_counts(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS,
                    by: Sequence[str] = ()) -> DataFrame:
    """Long form value counts: (by..., column_name, value, n); NULL is a value.

    One aggregate for all columns, combined map-side, so a scope of any size
    shuffles only its distinct values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return (
        df.select(*by, F.inline(pairs))
        .groupBy(*by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mode_order(count_missing: bool, missing: Sequence[str] = ("", SENTINEL)) -> Column:
    """Ordering for ``min_by`` over category counts: most frequent first, then
    present values before NULL, then the smallest value.  With
    ``count_missing=False`` NULL and the ``missing`` texts do not vote."""
    order = F.struct(-F.col("n"), F.col("value").isNull(), F.col("value"))
    if count_missing:
        return order
    voting = F.col("value").isNotNull() & ~F.col("value").isin(*missing)
    return F.when(voting, order)


def category_modes(counts: DataFrame, cols: Sequence[str], by: Sequence[str], *,
                   count_missing: bool = True,
                   fallbacks: Mapping[str, str] | None = None) -> DataFrame:
    """Wide modes per scope from ``category_counts``: ``<col>_mode``.

    A NULL mode (NULL won, or nothing voted) becomes the column's fallback.
    """
    fallbacks = fallbacks or {}
    order = mode_order(count_missing)
    aggs = []
    for c in cols:
        m = F.min_by(F.col("value"), F.when(F.col("column_name") == c, order))
        if c in fallbacks:
            m = F.coalesce(m, F.lit(fallbacks[c]))
        aggs.append(m.alias(f"{c}_mode"))
    return counts.groupBy(*by).agg(*aggs)


def seeded_draw(col: str, by: Sequence[str], seed: str | int, eligible: Column) -> Column:
    """Aggregate choosing one ``value`` among the ``eligible`` count rows of
    column ``col`` per scope: the one with the smallest seeded MD5.

    Uniform over distinct values, and a rerun of the same scope with the same
    seed draws the same value.  NULL may be drawn when it is eligible.
    """
    key = F.concat_ws(
        "\u001f", F.lit(str(seed)), *[F.col(k).cast("string") for k in by],
        F.coalesce(F.col("value"), F.lit("\u0000null")),
    )
    return F.min_by(F.col("value"), F.when((F.col("column_name") == col) & eligible, F.md5(key)))


def distinct_values(counts: DataFrame, col: str, exclude_missing: bool = True,
                    missing: Sequence[str] = (SENTINEL,)) -> DataFrame:
    """Distinct values of ``col`` per scope from ``category_counts``."""
    rows = counts.filter(F.col("column_name") == col)
    if exclude_missing:
        rows = rows.filter(F.col("value").isNotNull() & ~F.col("value").isin(*missing))
    return rows.drop("column_name", "n").withColumnRenamed("value", col)


def top_values(counts: DataFrame, by: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` most frequent values per scope and column, ranked 1..k.

    The window runs over the already aggregated counts, whose groups hold one
    row per distinct value; Spark applies the rank limit before sorting
    whole groups.
    """
    w = Window.partitionBy(*by, "column_name").orderBy(
        F.col("n").desc(), F.col("value").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*by, "column_name", F.col("rank").cast("int").alias("rank"), "value", "n")
    )
