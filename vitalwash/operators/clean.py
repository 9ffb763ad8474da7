"""Statistical cleaning: outlier caps and gap fills per scope.

Every operator states its statistics once, as aggregate expressions over a
scope (``by``), and ``scope_stats`` attaches them to the rows in one of two
ways:

* ``bounded=True``: window aggregates partitioned by the scope.  For many
  small scopes (one message, at most a few thousand readings) whose rows are
  already co-located, this is a single pass with no join and no exchange.
* otherwise: a grouped aggregate, combined map-side, joined back on the
  scope.  For few large scopes (an hour, a day) the statistics are written as
  a tiny table, which Spark broadcasts knowing its size; the rows of a hot
  scope never move.

``clean_readings`` chains the operators in the order the cleaner needs:
fences from the raw values, caps, means from the capped values, modes and
the category draw from the raw categories, fills.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwash.columns import SENTINEL
from vitalwash.operators.stats import APPROX_ACCURACY, attach, category_counts, mode_order, seeded_draw
from vitalwash.profiles import BLANK_PROFILE, SENTINEL_PROFILE, Profile

_SCOPE = "__scope"


def _with_scope(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """An empty scope means the whole frame: group by a constant column whose
    one-row statistics are broadcast."""
    if by:
        return df, list(by), False
    return df.withColumn(_SCOPE, F.lit(0)), [_SCOPE], True


def _drop_scope(df: DataFrame) -> DataFrame:
    return df.drop(_SCOPE) if _SCOPE in df.columns else df


def scope_stats(df: DataFrame, by: Sequence[str], exprs: Mapping[str, Column], *,
                bounded: bool = False, null_safe: bool = True,
                small: bool = False) -> DataFrame:
    """Add per-scope aggregates (name -> aggregate expression) to every row.

    ``bounded`` uses window aggregates over ``partitionBy(by)``; use it only
    when every scope is small.  Otherwise the aggregates are grouped and
    joined back (see ``vitalwash.operators.stats.attach``).
    """
    if bounded and by and not small:
        w = Window.partitionBy(*by)
        return df.withColumns({name: e.over(w) for name, e in exprs.items()})
    stats = df.groupBy(*by).agg(*[e.alias(name) for name, e in exprs.items()])
    return attach(df, stats, by, null_safe=null_safe, small=small)


def _pdisc(col: str, p: float) -> Column:
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def fence_exprs(iqr_cols: Sequence[str], sigma_cols: Sequence[str], *, exact: bool,
                iqr_k: float = 3.0, sigma_k: float = 3.0
                ) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Aggregates and the projections that turn them into fences.

    Returns ``(aggregates, quartiles, fences)``: per interquartile column
    ``c`` the quartiles ``__q1_c``/``__q3_c`` (exact: ``percentile_disc``,
    the smallest value with at least 25%/75% of the values at or below it;
    approximate: ``percentile_approx``, within 1% rank error) and fences
    ``[q1 - k*iqr, q3 + k*iqr]``; per sigma column the mean, sample deviation
    and fences ``mean -/+ k*sd``.  Counts ``__n_c`` come along.  Fences are
    NULL when undefined (no values; fewer than two for a deviation).
    """
    aggs: dict[str, Column] = {}
    quarts: dict[str, Column] = {}
    fences: dict[str, Column] = {}
    for c in iqr_cols:
        aggs[f"__n_{c}"] = F.count(c)
        if exact:
            aggs[f"__q1_{c}"] = _pdisc(c, 0.25)
            aggs[f"__q3_{c}"] = _pdisc(c, 0.75)
        else:
            aggs[f"__qa_{c}"] = F.percentile_approx(F.col(c), [0.25, 0.75], APPROX_ACCURACY)
            quarts[f"__q1_{c}"] = F.col(f"__qa_{c}")[0].cast("double")
            quarts[f"__q3_{c}"] = F.col(f"__qa_{c}")[1].cast("double")
        q1, q3 = F.col(f"__q1_{c}"), F.col(f"__q3_{c}")
        fences[f"__lo_{c}"] = q1 - F.lit(iqr_k) * (q3 - q1)
        fences[f"__hi_{c}"] = q3 + F.lit(iqr_k) * (q3 - q1)
    for c in sigma_cols:
        aggs[f"__n_{c}"] = F.count(c)
        aggs[f"__mean_{c}"] = F.avg(c)
        aggs[f"__sd_{c}"] = F.stddev_samp(c)
        m, s = F.col(f"__mean_{c}"), F.col(f"__sd_{c}")
        fences[f"__lo_{c}"] = m - F.lit(sigma_k) * s
        fences[f"__hi_{c}"] = m + F.lit(sigma_k) * s
    return aggs, quarts, fences


def with_fences(df: DataFrame, by: Sequence[str], iqr_cols: Sequence[str] = (),
                sigma_cols: Sequence[str] = (), *, exact: bool = False, iqr_k: float = 3.0,
                sigma_k: float = 3.0, bounded: bool = False, null_safe: bool = True,
                small: bool = False) -> DataFrame:
    """Rows with their scope's fence columns (see ``fence_exprs``)."""
    aggs, quarts, fences = fence_exprs(iqr_cols, sigma_cols, exact=exact, iqr_k=iqr_k,
                                       sigma_k=sigma_k)
    out = scope_stats(df, by, aggs, bounded=bounded, null_safe=null_safe, small=small)
    if quarts:
        out = out.withColumns(quarts)
    return out.withColumns(fences)


def fence_stats(df: DataFrame, by: Sequence[str], iqr_cols: Sequence[str] = (),
                sigma_cols: Sequence[str] = (), *, exact: bool = False,
                iqr_k: float = 3.0, sigma_k: float = 3.0) -> DataFrame:
    """Per-scope fences as a table, one row per scope (one aggregate)."""
    aggs, quarts, fences = fence_exprs(iqr_cols, sigma_cols, exact=exact, iqr_k=iqr_k,
                                       sigma_k=sigma_k)
    stats = df.groupBy(*by).agg(*[e.alias(n) for n, e in aggs.items()])
    if quarts:
        stats = stats.withColumns(quarts)
    return stats.withColumns(fences)


def cap(value: Column, lo: Column, hi: Column) -> Column:
    """Cap to [lo, hi]; a NULL or NaN fence or a NULL value leaves the value
    alone.  An infinite value makes the fences of its scope NaN.

    ``when`` is used rather than ``least``/``greatest``, which skip NULLs and
    would turn a missing value into a fence.
    """
    return (F.when((value > hi) & ~F.isnan(hi), hi).when((value < lo) & ~F.isnan(lo), lo)
            .otherwise(value))


def _capped(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: cap(F.col(c), F.col(f"__lo_{c}"), F.col(f"__hi_{c}")) for c in cols})


def clip_outliers(df: DataFrame, iqr_cols: Sequence[str], sigma_cols: Sequence[str],
                  by: Sequence[str] = (), *, exact: bool = False, iqr_k: float = 3.0,
                  sigma_k: float = 3.0, bounded: bool = False,
                  null_safe: bool = True) -> DataFrame:
    """Cap interquartile and sigma columns in one step, all fences computed
    from the uncapped input (one round; statistics are not recomputed)."""
    keep = df.columns
    df, by, small = _with_scope(df, by)
    fenced = with_fences(df, by, iqr_cols, sigma_cols, exact=exact, iqr_k=iqr_k,
                         sigma_k=sigma_k, bounded=bounded, null_safe=null_safe, small=small)
    return _capped(fenced, list(iqr_cols) + list(sigma_cols)).select(*keep)


def clip_iqr(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), *, k: float = 3.0,
             exact: bool = False, bounded: bool = False, null_safe: bool = True) -> DataFrame:
    """Cap ``cols`` to ``[Q1 - k*IQR, Q3 + k*IQR]`` of their scope; rows are kept."""
    return clip_outliers(df, cols, (), by, exact=exact, iqr_k=k, bounded=bounded,
                         null_safe=null_safe)


def clip_sigma(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), *, k: float = 3.0,
               bounded: bool = False, null_safe: bool = True) -> DataFrame:
    """Cap ``cols`` to mean -/+ k sample standard deviations of their scope."""
    return clip_outliers(df, (), cols, by, sigma_k=k, bounded=bounded, null_safe=null_safe)


def _fill_exprs(cols: Sequence[str]) -> dict[str, Column]:
    return {f"__fill_{c}": F.avg(c) for c in cols}


def _filled(col: str, default: float) -> Column:
    """The value, else its scope mean, else ``default`` (no value in scope)."""
    return F.coalesce(F.col(col), F.col(f"__fill_{col}"), F.lit(float(default)))


def impute_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), *,
                default: float = 0.0, bounded: bool = False,
                null_safe: bool = True) -> DataFrame:
    """Fill NULLs with the scope mean of the column as given, or ``default``
    when the column has no value in the scope."""
    keep = df.columns
    df, by, small = _with_scope(df, by)
    out = scope_stats(df, by, _fill_exprs(cols), bounded=bounded, null_safe=null_safe, small=small)
    return out.withColumns({c: _filled(c, default) for c in cols}).select(*keep)


def _row_mode_order(col: str, count_missing: bool, missing: Sequence[str] = ("", SENTINEL)) -> Column:
    """Per row, the ordering of its value in the scope's vote (window form of
    ``vitalwash.operators.stats.mode_order``)."""
    c = F.col(col)
    order = F.struct(-F.col(f"__cnt_{col}"), c.isNull(), c)
    if count_missing:
        return order
    return F.when(c.isNotNull() & ~c.isin(*missing), order)


def _draw_key(col: str, by: Sequence[str], seed: str | int, value: Column) -> Column:
    return F.md5(F.concat_ws(
        "\u001f", F.lit(str(seed)), *[F.col(k).cast("string") for k in by],
        F.coalesce(value, F.lit("\u0000null"))))


def with_choices(df: DataFrame, by: Sequence[str], mode_cols: Sequence[str], *,
                 fallbacks: Mapping[str, str] | None = None, count_missing: bool = True,
                 draw_col: str | None = None, draw_replaces: str = "sentinel",
                 token: str = SENTINEL, seed: str | int = 0, bounded: bool = False,
                 null_safe: bool = True, small: bool = False,
                 source: DataFrame | None = None) -> DataFrame:
    """Rows with their scope's category choices: ``__mode_<c>`` for each mode
    column (fallback applied when NULL wins or nothing votes) and ``__draw``.
    With grouped statistics, ``source`` (default: ``df``) is the frame they
    are counted on, e.g. the raw rows when ``df`` is a later stage of them.

    Modes: most frequent value, ties to the present, smallest one; with
    ``count_missing`` NULL, empty text and the sentinel vote too.  Draw: the
    eligible distinct value with the smallest seeded MD5 (uniform over
    values, the same on every rerun).
    """
    fallbacks = fallbacks or {}
    if bounded and by and not small:
        counts = {f"__cnt_{c}": F.count(F.lit(1)).over(Window.partitionBy(*by, c)) for c in mode_cols}
        d = df.withColumns(counts) if counts else df
        w = Window.partitionBy(*by)
        exprs = {}
        for c in mode_cols:
            m = F.min_by(F.col(c), _row_mode_order(c, count_missing)).over(w)
            exprs[f"__mode_{c}"] = F.coalesce(m, F.lit(fallbacks[c])) if c in fallbacks else m
        if draw_col:
            v = F.col(draw_col)
            eligible = (v.isNotNull() & (v != F.lit(token))) if draw_replaces == "sentinel" else F.lit(True)
            exprs["__draw"] = F.min_by(v, F.when(eligible, _draw_key(draw_col, by, seed, v))).over(w)
        return d.withColumns(exprs).drop(*counts)
    choices = choice_stats(source if source is not None else df, by, mode_cols, fallbacks=fallbacks,
                           count_missing=count_missing, draw_col=draw_col, draw_replaces=draw_replaces,
                           token=token, seed=seed)
    return attach(df, choices, by, null_safe=null_safe, small=small)


def choice_stats(df: DataFrame, by: Sequence[str], mode_cols: Sequence[str], *,
                 fallbacks: Mapping[str, str], count_missing: bool = True, draw_col: str | None = None,
                 draw_replaces: str = "sentinel", token: str = SENTINEL, seed: str | int = 0) -> DataFrame:
    """Per-scope category choices as a table, one row per scope (see
    ``with_choices``)."""
    cols = list(mode_cols) + ([draw_col] if draw_col and draw_col not in mode_cols else [])
    order = mode_order(count_missing)
    aggs = []
    for c in mode_cols:
        m = F.min_by(F.col("value"), F.when(F.col("column_name") == c, order))
        aggs.append((F.coalesce(m, F.lit(fallbacks[c])) if c in fallbacks else m).alias(f"__mode_{c}"))
    if draw_col:
        value = F.col("value")
        eligible = (value.isNotNull() & (value != F.lit(token))) if draw_replaces == "sentinel" else F.lit(True)
        aggs.append(seeded_draw(draw_col, by, seed, eligible).alias("__draw"))
    return category_counts(df, cols, by).groupBy(*by).agg(*aggs)


def _check_draw_rule(replaces: str) -> None:
    if replaces not in ("sentinel", "null"):
        raise ValueError(f"draw_replaces must be 'sentinel' or 'null', not {replaces!r}")


def _apply_draw(col: str, replaces: str, token: str) -> Column:
    c, draw = F.col(col), F.col("__draw")
    target = (c == F.lit(token)) if replaces == "sentinel" else c.isNull()
    return F.when(target & draw.isNotNull(), draw).otherwise(c)


def impute_mode(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), *,
                fallbacks: Mapping[str, str] | None = None, count_missing: bool = True,
                sentinel: str | None = None, bounded: bool = False,
                null_safe: bool = True) -> DataFrame:
    """Fill NULLs (and, with ``sentinel``, that token too) with the scope's
    most frequent value (see ``with_choices``); both fills share the one
    mode computed before either."""
    keep = df.columns
    df, by, small = _with_scope(df, by)
    out = with_choices(df, by, cols, fallbacks=fallbacks, count_missing=count_missing,
                       bounded=bounded, null_safe=null_safe, small=small)
    fills = {}
    for c in cols:
        missing = F.col(c).isNull()
        if sentinel is not None:
            missing = missing | (F.col(c) == F.lit(sentinel))
        fills[c] = F.when(missing, F.col(f"__mode_{c}")).otherwise(F.col(c))
    return out.withColumns(fills).select(*keep)


def replace_sentinel(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), *,
                     fallbacks: Mapping[str, str] | None = None, token: str = SENTINEL,
                     count_missing: bool = True, bounded: bool = False,
                     null_safe: bool = True) -> DataFrame:
    """Replace ``token`` in ``cols`` with the scope mode that fills their NULLs
    (NULLs themselves are left for ``impute_mode``)."""
    keep = df.columns
    df, by, small = _with_scope(df, by)
    out = with_choices(df, by, cols, fallbacks=fallbacks, count_missing=count_missing,
                       bounded=bounded, null_safe=null_safe, small=small)
    fills = {c: F.when(F.col(c) == F.lit(token), F.col(f"__mode_{c}")).otherwise(F.col(c))
             for c in cols}
    return out.withColumns(fills).select(*keep)


def impute_random_category(df: DataFrame, col: str, by: Sequence[str] = (), *,
                           replaces: str = "sentinel", seed: str | int = 0,
                           token: str = SENTINEL, bounded: bool = False,
                           null_safe: bool = True) -> DataFrame:
    """Replace missing ``col`` values with one value drawn per scope.

    ``replaces='sentinel'``: the token becomes a draw from the present
    non-token values; with none it stays.  ``replaces='null'``: NULL becomes a
    draw from every distinct value, NULL and the token included; a NULL draw
    keeps NULL.  The draw is the smallest seeded MD5, so reruns agree.
    """
    _check_draw_rule(replaces)
    keep = df.columns
    df, by, small = _with_scope(df, by)
    out = with_choices(df, by, (), draw_col=col, draw_replaces=replaces, token=token, seed=seed,
                       bounded=bounded, null_safe=null_safe, small=small)
    return out.withColumn(col, _apply_draw(col, replaces, token)).select(*keep)


def clean_readings(df: DataFrame, profile: Profile = SENTINEL_PROFILE,
                   by: Sequence[str] = (), *, exact: bool = False, seed: str | int = 0,
                   bounded: bool = False, colocate: bool = False,
                   null_safe: bool = True) -> DataFrame:
    """Cap outliers and fill gaps of typed readings, statistics per scope.

    Steps, all within one plan: fences of the uncapped values (quartiles,
    mean and deviation); caps; means of the capped measures, modes of the
    categories and the category draw; fills.

    ``bounded=True`` computes every statistic with window aggregates over the
    scope: one pass over co-located rows, for many small scopes (messages).
    ``colocate=True`` first hash-partitions the rows by the scope.  Without
    them, statistics are grouped aggregates joined back, for few large
    scopes (hours, days).
    """
    p = profile
    _check_draw_rule(p.draw_replaces)
    keep = df.columns
    df, by, small = _with_scope(df, by)
    if colocate and not small:
        df = df.repartition(*by)
    caps = list(p.iqr_columns) + list(p.sigma_columns)
    rules = {"exact": exact, "iqr_k": p.iqr_k, "sigma_k": p.sigma_k}
    choices = {"fallbacks": p.fallbacks, "draw_col": p.draw_column, "draw_replaces": p.draw_replaces,
               "token": p.sentinel, "seed": seed}
    where = {"null_safe": null_safe, "small": small}
    if bounded and by and not small:
        fenced = with_fences(df, by, p.iqr_columns, p.sigma_columns, bounded=True, **rules, **where)
        filled = scope_stats(_capped(fenced, caps).select(*df.columns), by, _fill_exprs(p.measures), bounded=True,
                             **where)
        chosen = with_choices(filled, by, p.mode_columns, bounded=True, **choices, **where)
    else:
        # Fences and choices both come from the rows as given, so one table carries them.
        first = attach(fence_stats(df, by, p.iqr_columns, p.sigma_columns, **rules),
                       choice_stats(df, by, p.mode_columns, **choices), by, null_safe=null_safe, staged=False)
        capped = _capped(attach(df, first, by, **where), caps)
        chosen = scope_stats(capped, by, _fill_exprs(p.measures), **where)
    fills: dict[str, Column] = {c: _filled(c, 0.0) for c in p.measures}
    for c in p.mode_columns:
        missing = F.col(c).isNull()
        if p.sentinel_takes_mode:
            missing = missing | (F.col(c) == F.lit(p.sentinel))
        fills[c] = F.when(missing, F.col(f"__mode_{c}")).otherwise(F.col(c))
    fills[p.draw_column] = _apply_draw(p.draw_column, p.draw_replaces, p.sentinel)
    return chosen.withColumns(fills).select(*keep)


def clean_readings_blank(df: DataFrame, by: Sequence[str] = (), **options) -> DataFrame:
    """``clean_readings`` with the blank profile: empty text is missing, NULL
    bmi is drawn from all values, the sentinel is kept."""
    return clean_readings(df, BLANK_PROFILE, by, **options)
