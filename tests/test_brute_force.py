"""Queries without reference SQL, recomputed independently in plain Python over collected inputs."""

import math
import struct

import numpy as np
import pandas as pd
import pytest
import xxhash

from feedlens.plans import alerts, experiments, feed_reports, product_reports


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1 - x)
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    tiny, c, d = 1e-300, 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 10000):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            f *= c * d
        if abs(c * d - 1.0) < 1e-15:
            break
    return math.exp(lbeta) * f / a


def welch(t_vals, c_vals):
    t_vals, c_vals = np.asarray(t_vals, float), np.asarray(c_vals, float)
    a, b = t_vals.var(ddof=1) / len(t_vals), c_vals.var(ddof=1) / len(c_vals)
    t = (t_vals.mean() - c_vals.mean()) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(t_vals) - 1) + b * b / (len(c_vals) - 1))
    two = betainc(df / 2, 0.5, df / (df + t * t))
    greater = two / 2 if t >= 0 else 1 - two / 2
    less = two / 2 if t <= 0 else 1 - two / 2
    return t, df, {"two-sided": two, "greater": greater, "less": less}


def mann_whitney(t_vals, c_vals):
    values = np.concatenate([t_vals, c_vals])
    ranks = pd.Series(values).rank(method="average").to_numpy()
    n1, n2 = len(t_vals), len(c_vals)
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    u2 = n1 * n2 - u1
    n = n1 + n2
    ties = pd.Series(values).value_counts().to_numpy().astype(float)
    sd = math.sqrt(n1 * n2 / 12 * ((n + 1) - (ties**3 - ties).sum() / (n * (n - 1))))
    tail = lambda u: math.erfc((u - n1 * n2 / 2 - 0.5) / sd / math.sqrt(2)) / 2
    return u1, {"greater": tail(u1), "less": tail(u2), "two-sided": min(1.0, 2 * tail(max(u1, u2)))}


@pytest.fixture(scope="module")
def units(spark, sf001):
    return experiments.user_metrics(spark, sf001).toPandas()


def arm_values(df, column, arm):
    return df.loc[(df.exp_group == arm) & df[column].notna(), column].to_numpy(float)


def test_hash_buckets_brute_force(spark, sf001, units):
    got = experiments.hash_buckets(spark, sf001).toPandas().set_index(["exp_group", "user_id"])["bucket"]
    for (arm, uid), bucket in got.items():
        assert bucket == xxhash.xxh64_intdigest(struct.pack("<I", uid), seed=0) % 50
    assert len(got) == len(units)


def test_bucket_ctr_brute_force(spark, sf001, units):
    u = units.copy()
    u["bucket"] = [xxhash.xxh64_intdigest(struct.pack("<I", int(x)), seed=0) % 50 for x in u.user_id]
    exp = u.groupby(["exp_group", "bucket"]).agg(users=("user_id", "size"), likes=("likes", "sum"), views=("views", "sum")).reset_index()
    got = experiments.bucket_ctr(spark, sf001).toPandas().sort_values(["exp_group", "bucket"]).reset_index(drop=True)
    exp = exp.sort_values(["exp_group", "bucket"]).reset_index(drop=True)
    assert got[["exp_group", "bucket", "users", "likes", "views"]].astype("int64").equals(exp[["exp_group", "bucket", "users", "likes", "views"]].astype("int64"))
    ratio = np.where(exp.views > 0, exp.likes / exp.views.where(exp.views > 0, 1), np.nan)
    assert np.allclose(got.bucket_ctr.to_numpy(float), ratio, equal_nan=True)


def shared_histogram(values_by_arm, bins):
    pooled = np.concatenate(list(values_by_arm.values()))
    lo, hi = pooled.min(), pooled.max()
    if lo == hi:
        lo, hi, bins = lo - 0.5, hi + 0.5, 1
    edges = np.linspace(lo, hi, bins + 1)
    return edges, {arm: np.histogram(v, bins=edges)[0] for arm, v in values_by_arm.items()}


def check_histogram(got, edges, counts, key="exp_group"):
    for arm, expected in counts.items():
        rows = got[got[key] == arm].sort_values("bin")
        assert rows["count"].tolist() == expected.tolist()
        assert np.allclose(rows["lower"], edges[:-1]) and np.allclose(rows["upper"], edges[1:])


def test_ctr_histogram_brute_force(spark, sf001, units):
    values = {arm: arm_values(units, "ctr", arm) for arm in (1, 2)}
    edges, counts = shared_histogram(values, 20)
    check_histogram(experiments.ctr_histogram(spark, sf001).toPandas(), edges, counts)


def test_ctr_histogram_auto_brute_force(spark, sf001, units):
    values = {arm: arm_values(units, "ctr", arm) for arm in (1, 2)}
    pooled = np.concatenate(list(values.values()))
    n, spread = len(pooled), pooled.max() - pooled.min()
    q1, q3 = np.percentile(pooled, [25, 75])
    width = min(max(2 * (q3 - q1) / n ** (1 / 3), spread / (2 * math.sqrt(n))), spread / (math.log2(n) + 1))
    bins = int(math.ceil(spread / width)) if spread > 0 else 1
    edges, counts = shared_histogram(values, bins)
    check_histogram(experiments.ctr_histogram_auto(spark, sf001).toPandas(), edges, counts)


def test_engagement_profile_brute_force(spark, sf001, units):
    got = experiments.engagement_profile(spark, sf001).toPandas()
    for metric in ("posts", "views", "likes"):
        values = {arm: arm_values(units, metric, arm) for arm in (1, 2)}
        edges, counts = shared_histogram(values, 20)
        check_histogram(got[got.metric == metric], edges, counts)


def test_welch_ctr_brute_force(spark, sf001, units):
    t, df, p = welch(arm_values(units, "ctr", 2), arm_values(units, "ctr", 1))
    for r in experiments.welch_ctr(spark, sf001).collect():
        assert r["t"] == pytest.approx(t, rel=1e-9) and r["df"] == pytest.approx(df, rel=1e-9)
        assert r["p_value"] == pytest.approx(p[r["alternative"]], abs=1e-9)


def test_welch_bucketed_brute_force(spark, sf001):
    b = experiments.bucket_ctr(spark, sf001).toPandas()
    t, df, p = welch(arm_values(b, "bucket_ctr", 2), arm_values(b, "bucket_ctr", 1))
    for r in experiments.welch_bucketed(spark, sf001).collect():
        assert r["t"] == pytest.approx(t, rel=1e-9)
        assert r["p_value"] == pytest.approx(p[r["alternative"]], abs=1e-9)


def test_welch_smoothed_brute_force(spark, sf001):
    s = experiments.smoothed_ctr(spark, sf001).toPandas()
    t, df, p = welch(arm_values(s, "smoothed_ctr", 2), arm_values(s, "smoothed_ctr", 1))
    for r in experiments.welch_smoothed(spark, sf001).collect():
        assert r["t"] == pytest.approx(t, rel=1e-9)
        assert r["p_value"] == pytest.approx(p[r["alternative"]], abs=1e-9)


def test_welch_linearized_and_report_brute_force(spark, sf001):
    lin = experiments.linearized_likes(spark, sf001).toPandas()
    rep = {r["experiment_id"]: r for r in experiments.linearization_report(spark, sf001).collect()}
    got = {(r["experiment_id"], r["alternative"]): r for r in experiments.welch_linearized(spark, sf001).collect()}
    for exp_id, control, treatment in ((4103, 0, 3), (4102, 1, 2)):
        part = lin[lin.experiment_id == exp_id]
        t, df, p = welch(arm_values(part, "linearized", treatment), arm_values(part, "linearized", control))
        for alt in ("two-sided", "greater", "less"):
            assert got[(exp_id, alt)]["t"] == pytest.approx(t, rel=1e-6)
            assert got[(exp_id, alt)]["p_value"] == pytest.approx(p[alt], abs=1e-9)
        assert rep[exp_id]["p_linearized"] == pytest.approx(p["two-sided"], abs=1e-9)
        assert rep[exp_id]["n_control"] == (part.exp_group == control).sum()


def test_mann_whitney_brute_force(spark, sf001, units):
    u1, p = mann_whitney(arm_values(units, "ctr", 2), arm_values(units, "ctr", 1))
    for r in experiments.mann_whitney_ctr(spark, sf001).collect():
        assert r["u1"] == pytest.approx(u1)
        assert r["p_value"] == pytest.approx(p[r["alternative"]], abs=1e-9)
    b = experiments.bucket_ctr(spark, sf001).toPandas()
    u1, p = mann_whitney(arm_values(b, "bucket_ctr", 2), arm_values(b, "bucket_ctr", 1))
    for r in experiments.mann_whitney_bucketed(spark, sf001).collect():
        assert r["u1"] == pytest.approx(u1)
        assert r["p_value"] == pytest.approx(p[r["alternative"]], abs=1e-9)


def test_bootstrap_difference_bounds(spark, sf001, units):
    r = experiments.bootstrap_difference(spark, sf001).collect()[0]
    stats = {}
    for arm in (1, 2):
        a = units[units.exp_group == arm]
        g = a.likes.sum() / a.views.sum()
        stats[arm] = (g, math.sqrt(((a.likes - g * a.views) ** 2).sum()) / a.views.sum())
    d = stats[2][0] - stats[1][0]
    s = math.sqrt(stats[2][1] ** 2 + stats[1][1] ** 2)
    assert abs(r["mean_diff"] - d) <= 0.2 * s
    assert abs(r["ci_low"] - (d - 1.96 * s)) <= 0.3 * s and abs(r["ci_high"] - (d + 1.96 * s)) <= 0.3 * s
    assert abs(r["share_positive"] - 0.5 * math.erfc((-d / s) / math.sqrt(2))) <= 0.05


def test_report_texts_state_the_numbers(spark, sf001):
    f = feed_reports.feed_report_text(spark, sf001).collect()[0]
    for v in (f["dau"], f["views"], f["likes"]):
        assert str(v) in f["text"]
    assert f"{math.floor(f['ctr'] * 100 + 0.5) / 100:.2f}" in f["text"]
    p = product_reports.product_report_text(spark, sf001).collect()[0]
    for v in (p["dau"], p["views"], p["likes"], p["messages_sent"]):
        assert str(v) in p["text"]
    assert f"{math.floor(p['ctr'] * 10000 + 0.5) / 100:.2f}%" in p["text"]


def test_alert_texts_state_the_numbers(spark, sf001):
    for r in alerts.alert_messages(spark, sf001).collect():
        assert r["metric"] in r["text"] and r["hm"] in r["text"]
        assert f"{math.floor(r['value'] * 100 + 0.5) / 100:.2f}" in r["text"]
        assert f"{math.floor(r['deviation'] * 100 + 0.5) / 100:.2f}%" in r["text"]


def test_odd_rows(spark):
    import datetime as dt

    from feedlens.operators import feed as feed_ops
    from feedlens.sources import schemas

    # Made-up feed rows for the test: a repeated delivery, odd action spellings,
    # NULL arm and post, user 0 and a reset clock.
    t = dt.datetime(2026, 2, 10, 12)
    rows = [
        (5, 1, "view", t, 0, 30, "iOS", 1, t),
        (5, 1, "view", t, 0, 30, "iOS", 1, t),
        (5, 1, " like", t, 0, 30, "iOS", 1, t),
        (5, None, "like", t, 0, 30, "iOS", 1, t),
        (0, 2, "View", t, None, 0, None, 1, t),
        (7, 3, "view", t, 1, 20, "android", None, t),
        (8, 4, "view", dt.datetime(1970, 1, 1), 1, 20, "IOS", 1, t),
    ]
    feed = spark.createDataFrame(rows, schemas.FEED_LOG)
    got = {r["user_id"]: r for r in feed_ops.user_metrics(feed, "2026-02-09", "2026-02-15", [1]).collect()}
    assert set(got) == {0, 5}
    assert (got[5]["views"], got[5]["likes"], got[5]["posts"]) == (2, 1, 1)
    assert got[0]["views"] == 0 and got[0]["ctr"] is None


def test_added_histograms_brute_force(spark, sf001):
    s = experiments.smoothed_ctr(spark, sf001).toPandas()
    edges, counts = shared_histogram({a: arm_values(s, "smoothed_ctr", a) for a in (1, 2)}, 20)
    check_histogram(experiments.smoothed_ctr_histogram(spark, sf001).toPandas(), edges, counts)
    b = experiments.bucket_ctr(spark, sf001).toPandas()
    edges, counts = shared_histogram({a: arm_values(b, "bucket_ctr", a) for a in (1, 2)}, 30)
    check_histogram(experiments.bucket_ctr_histogram(spark, sf001).toPandas(), edges, counts)
    reps = experiments.poisson_bootstrap(spark, sf001).toPandas()
    edges, counts = shared_histogram({a: arm_values(reps, "ctr", a) for a in (1, 2)}, 20)
    check_histogram(experiments.bootstrap_histogram(spark, sf001).toPandas(), edges, counts)
    lin = experiments.linearized_likes(spark, sf001).toPandas()
    got = experiments.linearized_histogram(spark, sf001).toPandas()
    for exp_id, arms in ((4103, (0, 3)), (4102, (1, 2))):
        part = lin[lin.experiment_id == exp_id]
        edges, counts = shared_histogram({a: arm_values(part, "linearized", a) for a in arms}, 20)
        check_histogram(got[got.experiment_id == exp_id], edges, counts)
