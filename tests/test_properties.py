"""Invariants of the cleaning over random small scopes.

The readings are generated by Hypothesis for the test; they include NULLs,
empty text and the missing-value sentinel.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from vitalwash.columns import SENTINEL
from vitalwash.operators.clean import clean_readings
from vitalwash.profiles import SENTINEL_PROFILE

DDL = ("k int, scope int, id string, temperature double, calories double, distance double, "
       "bpm double, steps double, age string, gender string, bmi string")
number = st.one_of(st.none(), st.floats(-500, 5000, allow_nan=False, allow_infinity=False))
category = st.sampled_from([None, "", SENTINEL, "MALE", "FEMALE", "<30", "<19", "21.0"])
reading = st.tuples(st.integers(0, 2), number, number, number, number, number,
                    category, category, category)


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(reading, min_size=1, max_size=40), bounded=st.booleans())
def test_cleaning_invariants(spark, rows, bounded):
    data = [(i, s, "u", t, c, d, b, p, a, g, m) for i, (s, t, c, d, b, p, a, g, m) in enumerate(rows)]
    df = spark.createDataFrame(data, DDL)
    out = {r["k"]: r for r in clean_readings(df, SENTINEL_PROFILE, ["scope"], exact=True,
                                             bounded=bounded, seed=1).collect()}
    assert sorted(out) == list(range(len(data)))
    for scope in {r[1] for r in data}:
        inside = [r for r in data if r[1] == scope]
        for pos, col in ((3, "temperature"), (4, "calories"), (5, "distance"), (6, "bpm"), (7, "steps")):
            present = [r[pos] for r in inside if r[pos] is not None]
            lo, hi = (min(present), max(present)) if present else (0.0, 0.0)
            for r in inside:
                v = out[r[0]][col]
                assert v is not None
                assert lo - 1e-9 <= v <= hi + 1e-9
                if col == "temperature" and r[pos] is not None:
                    assert v == r[pos]
        draws = {out[r[0]]["bmi"] for r in inside if r[10] == SENTINEL}
        assert len(draws) <= 1
        for r in inside:
            if r[10] not in (None, SENTINEL):
                assert out[r[0]]["bmi"] == r[10]
            if r[10] is None:
                assert out[r[0]]["bmi"] is None
            if r[9] not in (None, SENTINEL):
                assert out[r[0]]["gender"] == r[9]
            assert out[r[0]]["gender"] is not None and out[r[0]]["age"] is not None
