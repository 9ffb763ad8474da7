"""Approximate quartiles stay within 1% rank error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalwash.plans import feed


def test_approx_quartiles_within_rank_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    approx = feed.approx_quartiles_per_message(spark, data)
    rows = feed.derive_event_hour(spark, data)
    long = rows.select("message_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
        for c in ("calories", "distance", "steps")]))).filter(F.col("v").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault((r["message_id"], r["column_name"]), []).append(r["v"])
    checked = 0
    for r in approx.collect():
        vs = sorted(values.get((r["message_id"], r["column_name"]), []))
        if not vs:
            assert r["q1"] is None and r["q3"] is None
            continue
        n = len(vs)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            exact_rank = next(i for i, v in enumerate(vs, start=1) if i >= p * n)
            ranks = [i for i, v in enumerate(vs, start=1) if v == q]
            assert ranks, (q, vs)
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n
            checked += 1
    assert checked > 0
