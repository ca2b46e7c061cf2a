"""Randomised arms with ties: the distributed tests equal their plain Python definitions."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators import distribution as dist
from feedlens.operators import significance as sig
from tests.test_brute_force import mann_whitney, shared_histogram, welch

# Made-up metric values for the test: few distinct values, so ties are common.
arm = st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.25, 0.3, 0.5, 0.75, 1.0, 0.125]), min_size=3, max_size=40)


def frame(spark, treatment, control, partitions):
    rows = [(2, i, v) for i, v in enumerate(treatment)] + [(1, 1000 + i, v) for i, v in enumerate(control)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, v double").repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(treatment=arm, control=arm, partitions=st.integers(1, 5))
def test_tests_and_histogram_match_definitions(spark, treatment, control, partitions):
    df = frame(spark, treatment, control, partitions)
    t_vals, c_vals = np.array(treatment), np.array(control)

    got = {r["alternative"]: r for r in sig.welch_test(df, "v", 2, 1).collect()}
    if t_vals.var(ddof=1) / len(t_vals) + c_vals.var(ddof=1) / len(c_vals) > 0:
        t, dof, p = welch(t_vals, c_vals)
        for alt, r in got.items():
            assert r["t"] == pytest.approx(t, rel=1e-9, abs=1e-12)
            assert r["p_value"] == pytest.approx(p[alt], abs=1e-9)
    else:
        assert all(r["p_value"] is None for r in got.values())

    mw = {r["alternative"]: r for r in sig.mann_whitney(df, "v", 2, 1, ranges=4).collect()}
    if len(set(treatment) | set(control)) > 1:
        u1, p = mann_whitney(t_vals, c_vals)
        for alt, r in mw.items():
            assert r["u1"] == pytest.approx(u1)
            assert r["p_value"] == pytest.approx(p[alt], abs=1e-9)
            assert r["u1"] + (len(t_vals) * len(c_vals) - r["u1"]) == len(t_vals) * len(c_vals)

    edges, counts = shared_histogram({2: t_vals, 1: c_vals}, 7)
    hist = dist.histogram(df, "v", by=["exp_group"], bins=7).toPandas()
    for g, expected in counts.items():
        rows = hist[hist.exp_group == g].sort_values("bin")
        assert rows["count"].tolist() == expected.tolist()
