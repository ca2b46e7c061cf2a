"""Small hand-built inputs with values worked out from the formulas."""

import datetime as dt
import math

import pytest
import struct

import xxhash
from pyspark.sql import functions as F

from feedlens.functions.distributions import t_two_sided
from feedlens.functions.hashing import hash_bucket
from feedlens.operators import anomaly
from feedlens.operators import distribution as dist
from feedlens.operators import experiments as exp_ops
from feedlens.operators import feed as feed_ops
from feedlens.operators import messenger as msg_ops
from feedlens.operators import product as product_ops
from feedlens.operators import significance as sig
from feedlens.functions.columns import ratio
from feedlens.sources import schemas

CONTROL = [(1, 4), (2, 10), (3, 10), (1, 2), (5, 20)]
TREATMENT = [(0, 5), (1, 10), (2, 10), (1, 4), (3, 20)]


@pytest.fixture(scope="module")
def units(spark):
    # Made-up (likes, views) per user for two arms, with tied CTRs.
    rows = [(1, 10 + i, l, v) for i, (l, v) in enumerate(CONTROL)] + [(2, 20 + i, l, v) for i, (l, v) in enumerate(TREATMENT)]
    df = spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", ratio("likes", "views"))


def by_alt(df):
    return {r["alternative"]: r for r in df.collect()}


def test_pooled_ctr(units):
    got = {r["exp_group"]: r["ctr"] for r in feed_ops.pooled_ratio(units, ["exp_group"]).collect()}
    assert got[1] == pytest.approx(12 / 46)
    assert got[2] == pytest.approx(7 / 49)


def test_describe(units):
    r = {x["exp_group"]: x for x in dist.describe_metric(units, "ctr", ["exp_group"]).collect()}[1]
    assert r["n"] == 5
    assert r["mean"] == pytest.approx(0.3)
    assert r["std"] == pytest.approx(0.117260, abs=1e-6)
    assert (r["q25"], r["median"], r["q75"]) == pytest.approx((0.25, 0.25, 0.3))


def test_histogram_four_bins(units):
    h = dist.histogram(units, "ctr", by=["exp_group"], bins=4).collect()
    counts = {g: [r["count"] for r in sorted((x for x in h if x["exp_group"] == g), key=lambda x: x["bin"])] for g in (1, 2)}
    assert counts == {1: [0, 1, 3, 1], 2: [2, 2, 1, 0]}


def test_histogram_zero_range(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.3), (2, 0.3)], "exp_group int, ctr double")
    rows = dist.histogram(df, "ctr", by=["exp_group"], bins=20).collect()
    assert len(rows) == 2
    assert all((r["lower"], r["upper"]) == pytest.approx((-0.2, 0.8)) for r in rows)
    assert sorted(r["count"] for r in rows) == [1, 2]


def test_smoothed_and_linearized(units):
    sm = {r["user_id"]: r["smoothed_ctr"] for r in exp_ops.smoothed_ratio(units).collect()}
    assert sm[10] == pytest.approx(0.256039, abs=1e-6)
    assert sm[20] == pytest.approx(0.071429, abs=1e-6)
    lin = {r["user_id"]: r["linearized"] for r in exp_ops.linearize(units, 1).collect()}
    assert lin[10] == pytest.approx(-0.043478, abs=1e-6)
    assert lin[20] == pytest.approx(-1.304348, abs=1e-6)
    assert sum(v for k, v in lin.items() if k < 20) == pytest.approx(0.0, abs=1e-12)


def test_welch_on_ctr(units):
    r = by_alt(sig.welch_test(units, "ctr", 2, 1))
    assert r["two-sided"]["t"] == pytest.approx(-2.359071, abs=1e-6)
    assert r["two-sided"]["df"] == pytest.approx(7.705052, abs=1e-6)
    assert r["two-sided"]["p_value"] == pytest.approx(0.047193, abs=1e-6)
    assert r["less"]["p_value"] == pytest.approx(0.023596, abs=1e-6)
    assert r["greater"]["p_value"] == pytest.approx(0.976404, abs=1e-6)


def test_welch_smoothed_and_linearized(units):
    sm = by_alt(sig.welch_test(exp_ops.smoothed_ratio(units), "smoothed_ctr", 2, 1))["two-sided"]
    assert (sm["t"], sm["df"], sm["p_value"]) == pytest.approx((-4.459202, 7.760429, 0.002278), abs=1e-6)
    lin = by_alt(sig.welch_test(exp_ops.linearize(units, 1), "linearized", 2, 1))["two-sided"]
    assert (lin["t"], lin["df"], lin["p_value"]) == pytest.approx((-2.691679, 6.059800, 0.035623), abs=1e-6)


def test_welch_swap_negates_t(units):
    a = by_alt(sig.welch_test(units, "ctr", 2, 1))
    b = by_alt(sig.welch_test(units, "ctr", 1, 2))
    assert a["two-sided"]["t"] == pytest.approx(-b["two-sided"]["t"])
    assert a["less"]["p_value"] == pytest.approx(b["greater"]["p_value"])


def test_mann_whitney_on_ctr(units):
    r = by_alt(sig.mann_whitney(units, "ctr", 2, 1))
    assert r["two-sided"]["u1"] == pytest.approx(2.5)
    assert r["two-sided"]["p_value"] == pytest.approx(0.043878, abs=1e-6)
    assert r["less"]["p_value"] == pytest.approx(0.021939, abs=1e-6)
    assert r["greater"]["p_value"] == pytest.approx(0.987039, abs=1e-6)


def test_mann_whitney_many_ranges_equal_one(spark):
    rows = [(1 + (i % 2), i, float((i * 7919) % 97)) for i in range(400)]
    df = spark.createDataFrame(rows, "exp_group int, user_id long, v double")
    a = by_alt(sig.mann_whitney(df, "v", 2, 1))
    n1 = a["two-sided"]["n_treatment"]
    n2 = a["two-sided"]["n_control"]
    u1 = sum(((x > y) + 0.5 * (x == y)) for g1, _, x in rows if g1 == 2 for g2, _, y in rows if g2 == 1)
    assert a["two-sided"]["u1"] == pytest.approx(u1)
    assert 0 <= a["two-sided"]["u1"] <= n1 * n2


def test_welch_null_when_arm_too_small(spark):
    df = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.4), (2, 3, 0.1)], "exp_group int, user_id long, ctr double")
    r = by_alt(sig.welch_test(df, "ctr", 2, 1))["two-sided"]
    assert r["p_value"] is None and r["t"] is None


def test_decide_is_strict(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (None,)], "p_value double")
    got = [r["reject"] for r in sig.decide(df).orderBy(F.col("p_value").asc_nulls_last()).collect()]
    assert got == [True, False, None]


def test_t_tail_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.228138851986, 10.0)], "t double, df double")
    got = [r[0] for r in df.select(t_two_sided("t", "df")).collect()]
    assert got == pytest.approx([0.5, 0.05], abs=1e-9)


def test_hash_buckets_match_xxhash(spark):
    ids = list(range(6)) + [101017, 2**31 - 1, 2**31, 2**32 - 1, 987654321]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = [r[0] for r in df.select(hash_bucket("user_id", 50)).collect()]
    expected = [xxhash.xxh64_intdigest(struct.pack("<I", i), seed=0) % 50 for i in ids]
    assert got == expected
    assert got[:6] == [22, 47, 12, 7, 19, 31]


def test_forest_normalizer():
    assert anomaly.average_path_length_value(19) == pytest.approx(5.040438, abs=1e-6)


def messages_df(spark, rows):
    """Made-up messages for the test: (sender, receiver, day of March 2026)."""
    data = [(s, r, dt.datetime(2026, 3, d, 12, 0), 1, 20 + s, "Android", dt.datetime(2026, 3, d, 12, 1)) for s, r, d in rows]
    return spark.createDataFrame(data, schemas.MESSAGE_LOG).withColumnRenamed("reciever_id", "receiver_id")


def test_messenger_fan_out(spark):
    msgs = messages_df(spark, [(1, 2, 1), (1, 2, 1), (2, 1, 1), (2, 1, 2), (3, 1, 2)])
    got = sorted((r["date"].day, r["user_id"], r["messages_sent"], r["messages_received"], r["users_sent"], r["users_received"]) for r in msg_ops.messenger_user_daily(msgs).collect())
    assert got == [(1, 1, 2, 1, 1, 1), (1, 2, 1, 2, 1, 1), (2, 1, 0, 2, 0, 2), (2, 2, 1, 0, 1, 0), (2, 3, 1, 0, 1, 0)]
    by_user = msg_ops.messenger_user_daily_by_user(msgs).collect()
    assert len(by_user) == 6
    assert sum(r["messages_sent"] for r in by_user) == 9


def feed_df(spark, rows):
    """Made-up feed rows for the test: (user, post, action, time)."""
    data = [(u, p, a, t, 0, 30, "iOS", 1, t) for u, p, a, t in rows]
    return spark.createDataFrame(data, schemas.FEED_LOG)


def test_slot_edges(spark):
    feed = feed_df(spark, [(1, 1, "view", dt.datetime(2026, 3, 8, 10, 59, 59)), (2, 1, "view", dt.datetime(2026, 3, 8, 11, 0, 0))])
    slots = feed_ops.feed_slots(feed, "2026-03-08 11:07:00", since="2026-03-08 00:00:00").collect()
    assert [(r["hm"], r["users"]) for r in slots] == [("10:45", 1)]


def test_no_events_yesterday(spark):
    feed = feed_df(spark, [(1, 1, "view", dt.datetime(2026, 3, 1, 9))])
    r = feed_ops.feed_day_kpis(feed, "2026-03-08 11:00:00").collect()
    assert len(r) == 1
    assert (r[0]["date"], r[0]["dau"], r[0]["views"], r[0]["likes"], r[0]["ctr"]) == (None, 0, 0, 0, None)


def test_user_with_likes_and_no_views(spark):
    feed = feed_df(spark, [(1, 1, "like", dt.datetime(2026, 2, 10, 9)), (2, 1, "view", dt.datetime(2026, 2, 10, 9)), (2, 1, "like", dt.datetime(2026, 2, 10, 9))])
    units = feed_ops.user_metrics(feed, "2026-02-09", "2026-02-15", [1])
    got = {r["user_id"]: r for r in exp_ops.linearize(exp_ops.smoothed_ratio(units), 1).collect()}
    assert got[1]["ctr"] is None
    assert got[1]["smoothed_ctr"] is not None and got[1]["linearized"] is not None


def test_deviation(spark):
    series = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 7, 0, 0), 100.0), ("a", dt.datetime(2026, 3, 7, 0, 15), 110.0),
         ("b", dt.datetime(2026, 3, 7, 0, 0), 0.0), ("b", dt.datetime(2026, 3, 7, 0, 15), 5.0)],
        "metric string, slot timestamp_ntz, value double",
    )
    got = {(r["metric"], r["slot"].minute): r["deviation"] for r in anomaly.deviation(series).collect()}
    assert got[("a", 15)] == pytest.approx(10.0)
    assert got[("b", 15)] == 0.0
    assert got[("a", 0)] is None


def test_constant_history_scores_half(spark):
    start = dt.datetime(2026, 3, 7)
    rows = [("m", start + dt.timedelta(minutes=15 * i), 7.0) for i in range(19)] + [("m", start + dt.timedelta(minutes=15 * 19), 70.0)]
    series = spark.createDataFrame(rows, "metric string, slot timestamp_ntz, value double")
    got = sorted(anomaly.isolation_scores(series).collect(), key=lambda r: r["slot"])
    assert all(r["score"] is None and r["is_alert"] is False for r in got[:19])
    assert got[19]["score"] == 0.5 and got[19]["is_alert"] is False


def test_forest_scores_are_bounded_and_repeatable(spark):
    start = dt.datetime(2026, 3, 7)
    rows = [("m", start + dt.timedelta(minutes=15 * i), float((i * 37) % 11)) for i in range(60)]
    series = spark.createDataFrame(rows, "metric string, slot timestamp_ntz, value double")
    a = {r["slot"]: r["score"] for r in anomaly.isolation_scores(series).collect()}
    b = {r["slot"]: r["score"] for r in anomaly.isolation_scores(series.repartition(7)).collect()}
    assert a == b
    scored = [v for v in a.values() if v is not None]
    assert len(scored) == 41 and all(0 < v < 1 for v in scored)


def test_top_posts_ties_keep_lower_id(spark):
    posts = spark.createDataFrame([(p, 1, 1, 5 if p < 29 else 3) for p in range(1, 33)], "post_id long, coverage long, views long, likes long")
    top = product_ops.top_posts(posts, 30).collect()
    assert len(top) == 30
    assert sorted(r["post_id"] for r in top)[-2:] == [29, 30]
    assert [r["rank"] for r in sorted(top, key=lambda r: r["rank"])] == list(range(30))


def test_percent_text_rounds_half_up(spark):
    from feedlens.functions.formatting import percent_two_decimals, two_decimals

    df = spark.createDataFrame([(0.125, 0.21345), (None, None)], "a double, b double")
    got = df.select(two_decimals("a"), percent_two_decimals("b")).collect()
    assert tuple(got[0]) == ("0.13", "21.35%")
    assert tuple(got[1]) == ("n/a", "n/a")
    assert math.isfinite(0.125)


def test_slot_join_on_user_pairs_across_slots(spark):
    # Made-up messages: user 1 sends in slot 12:00, receives in slot 12:30.
    data = [
        (1, 2, dt.datetime(2026, 3, 7, 12, 1), 1, 20, "iOS", dt.datetime(2026, 3, 7, 12, 2)),
        (2, 1, dt.datetime(2026, 3, 7, 12, 31), 1, 21, "iOS", dt.datetime(2026, 3, 7, 12, 32)),
    ]
    msgs = spark.createDataFrame(data, schemas.MESSAGE_LOG).withColumnRenamed("reciever_id", "receiver_id")
    dated = sorted(tuple(r) for r in msg_ops.messenger_user_slots(msgs, "2026-03-08 11:00:00").collect())
    assert len(dated) == 4
    by_user = sorted(tuple(r) for r in msg_ops.messenger_user_slots(msgs, "2026-03-08 11:00:00", join_on="user").collect())
    assert [(r[1], r[2], r[4]) for r in by_user] == [(1, 1, 1), (2, 1, 1)]


def test_user_daily_audiences(spark):
    t = dt.datetime(2026, 3, 7, 9)
    feed = feed_df(spark, [(1, 1, "view", t), (2, 1, "view", t)])
    # Made-up messages: user 1 (same attributes as in the feed) writes to user 3.
    msgs = spark.createDataFrame([(1, 3, t, 0, 30, "iOS", t)], schemas.MESSAGE_LOG).withColumnRenamed("reciever_id", "receiver_id")
    both = product_ops.user_daily(feed, msgs, "both").collect()
    assert [(r["user_id"], r["messages_sent"]) for r in both] == [(1, 1)]
    anyone = sorted((r["user_id"], r["views"], r["messages_received"]) for r in product_ops.user_daily(feed, msgs, "any").collect())
    assert anyone == [(1, 1, 0), (2, 1, 0), (3, 0, 1)]
    with pytest.raises(ValueError):
        product_ops.user_daily(feed, msgs, "neither")


def test_detect_alerts_backfill_and_latest(spark):
    start = dt.datetime(2026, 3, 7)
    rows = [(start + dt.timedelta(minutes=15 * i), 10 + i % 3, 20 + (i * 7) % 5, 3, 4, 2, 2) for i in range(30)]
    slots = spark.createDataFrame(rows, "slot timestamp_ntz, feed_users int, views int, likes int, messages_sent int, messages_received int, ignored int")
    slots = slots.withColumn("ctr", F.col("likes") / F.col("views"))
    every = anomaly.detect_alerts(slots, latest_only=False)
    assert every.count() == 30 * 6
    last = {r["metric"]: r for r in anomaly.detect_alerts(slots).collect()}
    assert set(last) == {m for m, _ in anomaly.SLOT_METRICS}
    assert all(r["slot"] == start + dt.timedelta(minutes=15 * 29) for r in last.values())
    assert last["likes"]["score"] == 0.5 and last["likes"]["deviation"] == 0.0
