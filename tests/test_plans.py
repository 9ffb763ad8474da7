"""Plan shape: built-in expressions only, pruned scans, bounded shuffles."""

from __future__ import annotations

import pytest

from vitalwash.plans import feed, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _clean_feed(spark, data):
    return feed.clean_feed(feed.feed(spark, data))


def _clean_history_hourly(spark, data):
    return history.clean_history(spark, data, "time")


@pytest.mark.parametrize("job", [_clean_feed, feed.clean_feed_by_event_hour,
                                 _clean_history_hourly, history.history_row_ordinal,
                                 history.late_history_rows, feed.late_feed_messages])
def test_no_python_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in plan


def test_feed_scan_reads_only_what_it_needs(spark, data_root):
    plan = _plan(_clean_feed(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<message_id:bigint,value:binary>" in plan


@pytest.mark.parametrize("job", [_clean_feed, feed.cleaning_change_counts,
                                 feed.clip_outliers_combined, feed.outlier_fence_report,
                                 feed.impute_bmi_sentinel_draw])
def test_message_scope_shuffles_once_and_joins_nothing(spark, data_root, job):
    """Per-message jobs hash-partition the raw messages once; decoding and
    every window statistic after it run inside that partitioning."""
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(message_id" in plan
    assert "Join" not in plan


def test_hour_scope_uses_grouped_statistics(spark, data_root):
    """Few large scopes: statistics are grouped aggregates joined back, never
    a window over a whole hour."""
    plan = _plan(feed.clean_feed_by_event_hour(spark, f"{data_root}/sf0.001"))
    assert "Join" in plan
    assert "Window [" not in plan


def test_hour_scope_statistics_are_broadcast_after_measuring(spark, data_root):
    """The statistics tables of large scopes are one row per scope; adaptive
    execution measures them at run time and broadcasts them (a sort-merge
    join remains the plan beyond its size threshold)."""
    df = feed.clean_feed_by_event_hour(spark, f"{data_root}/sf0.001")
    assert "Exchange hashpartitioning" not in _plan(df)
    assert df.count() > 0
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final
