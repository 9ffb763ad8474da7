"""Row and column quality rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwash.columns import KEY_FIELDS, READING_FIELDS
from vitalwash.functions.parsing import is_present_number


def drop_sparse_rows(df: DataFrame, cols: Sequence[str] = READING_FIELDS,
                     min_present: int = 5) -> DataFrame:
    """Keep rows with at least ``min_present`` non-NULL values among ``cols``.

    Carried columns outside ``cols`` (keys, positions) do not count.
    """
    return df.dropna(thresh=min_present, subset=list(cols))


def require_keys(df: DataFrame, cols: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(subset=list(cols))


def present_count(cols: Sequence[str], numeric: Sequence[str] = ()):
    """Number of present values among ``cols``; for ``numeric`` columns NaN
    counts as missing."""
    terms = [
        (is_present_number(c) if c in numeric else F.col(c).isNotNull()).cast("int")
        for c in cols
    ]
    return sum(terms[1:], terms[0])


def column_presence(df: DataFrame, numeric: Sequence[str] = (),
                    extra: dict | None = None) -> DataFrame:
    """One row per column: present (neither NULL nor NaN; empty text counts),
    and total rows.  One aggregate over the table; ``extra`` aggregates
    (name -> column) ride along and are repeated on every row."""
    cols = df.columns
    extra = extra or {}
    agg = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(F.when(is_present_number(c) if c in numeric else F.col(c).isNotNull(), 1))
          .alias(f"__p{i}") for i, c in enumerate(cols)],
        *[expr.alias(name) for name, expr in extra.items()],
    )
    stack = ", ".join(f"'{c}', `__p{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, present)", "__total AS total",
                          *[f"`{name}`" for name in extra])


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.3,
                        numeric: Sequence[str] = (),
                        required: Sequence[str] = ()) -> DataFrame:
    """Keep the columns present (neither NULL nor NaN) in at least
    ``min_fraction`` of the rows.

    This is a schema decision, so it needs one small action: a single
    aggregate row of counts is collected.  A ``required`` column that falls
    under the threshold raises ``ValueError``.
    """
    stats = column_presence(df, numeric).collect()
    keep = [r["column_name"] for r in stats if r["present"] >= min_fraction * r["total"]]
    missing = [c for c in required if c not in keep]
    if missing:
        raise ValueError(f"required columns under {min_fraction:.0%} present: {missing}")
    return df.select(*keep)


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Project to ``keep`` in that order (default: all), less ``drop``."""
    cols = list(keep) if keep is not None else df.columns
    return df.select(*[c for c in cols if c not in set(drop)])
