"""The best few rows of many groups, inside a task and over all tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(group: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller
    key; ordered by group, then best first."""
    order = np.lexsort((key, -score, group))
    ordered = group[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def ranked(found: DataFrame, group: str, order: Sequence[Column], k: int, spread: str) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 (``rank``).

    Groups are first cut into 64 parts by a hash of ``spread``, so that the rows
    which many tasks found for one group never meet in one task.
    """
    parts = Window.partitionBy(group, F.pmod(F.xxhash64(spread), F.lit(64))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    whole = Window.partitionBy(group).orderBy(*order)
    return some.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
