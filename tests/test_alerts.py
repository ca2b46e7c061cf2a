"""Alerts through outages, reruns of scores, and the review of thresholds, over made-up logs where outages are needed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import anomaly, audience
from feedlens.plans import alerts
from feedlens.plans.workspace import Workspace
from feedlens.sources import schemas
from feedlens.sources.sinks import read_outbox

AS_OF = "2026-03-08 11:00:00"


def made_up_logs(spark, folder, feed_until, messages_until):
    """Steady made-up traffic from March 7 on: 4 + (slot % 3) views, 2 likes and 3 messages in every slot, up to an outage."""
    start = dt.datetime(2026, 3, 7)
    feed, messages = [], []
    for i in range(140):
        t = start + dt.timedelta(minutes=15 * i, seconds=5)
        if t < feed_until:
            feed += [(u, 1, "view" if u < 4 + i % 3 else "like", t, 0, 30, "iOS", 1, t) for u in range(6 + i % 3)]
        if t < messages_until:
            messages += [(u, u + 1, t, 0, 30, "iOS", t) for u in range(1, 4)]
    spark.createDataFrame(feed, schemas.FEED_LOG).write.parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame(messages, schemas.MESSAGE_LOG).write.parquet(f"{folder}/message_actions.parquet")
    return str(folder)


def test_both_services_silent(spark, tmp_path):
    data = made_up_logs(spark, tmp_path, dt.datetime(2026, 3, 8, 10, 45), dt.datetime(2026, 3, 8, 10, 30))
    found = {r.metric: r for r in alerts.outage_alert_report(spark, data).collect()}
    assert {r.slot for r in found.values()} == {dt.datetime(2026, 3, 8, 10, 45)} and len(found) == 6
    for metric in ("users", "views", "likes"):
        assert (found[metric].value, found[metric].deviation, found[metric].is_alert) == (0, 100, metric != "likes")
    # Likes never varied, so a forest has nothing to split; CTR is unknown without views.
    assert found["likes"].score == 0.5
    assert (found["ctr"].value, found["ctr"].score, found["ctr"].deviation, found["ctr"].is_alert) == (None, None, None, False)
    assert found["ctr"].previous_value == 0.5
    # The messenger fell silent a slot earlier.
    assert (found["messages_sent"].value, found["messages_sent"].previous_value, found["messages_sent"].deviation) == (0, 0, 0)
    outbox = Workspace(spark, data).out("outbox")
    texts = read_outbox(spark, outbox, "outage_alerts", AS_OF).where("kind = 'text'")
    assert {r.name for r in texts.collect()} == {m for m, r in found.items() if r.is_alert}
    alerts.outage_alert_report(spark, data, threshold=1.0)
    assert read_outbox(spark, outbox, "outage_alerts", AS_OF).count() == 0


def test_an_old_slot_never_raises_its_alert_again(spark, tmp_path):
    data = made_up_logs(spark, tmp_path, dt.datetime(2026, 3, 8, 9), dt.datetime(2026, 3, 9))
    found = alerts.alert_report(spark, data, how="outer").collect()
    assert {r.slot for r in found} == {dt.datetime(2026, 3, 8, 10, 45)}
    assert [r.is_alert for r in found if r.metric == "ctr"] == [False]


def test_a_rerun_from_any_day_leaves_the_same_scores(spark, sf0001):
    read = lambda: {(r.metric, r.slot): (r.value, r.score, r.is_alert) for r in spark.read.parquet(Workspace(spark, sf0001).out("slot_scores")).collect()}
    alerts.anomaly_scores(spark, sf0001)
    full = read()
    for since in ("2026-03-07 00:00:00", "2026-02-02 12:05:00"):
        alerts.anomaly_scores(spark, sf0001, since=since)
        assert read() == full


def test_threshold_review_counts_the_stored_scores(spark, sf0001):
    scores = [r for r in alerts.anomaly_scores(spark, sf0001).collect() if r.score is not None]
    rows = alerts.alert_threshold_review(spark, sf0001).collect()
    assert len(rows) == 42
    for row in rows:
        mine = [r.score for r in scores if r.metric == row.metric]
        above = sum(s > float(row.threshold) for s in mine)
        assert (row.slots, row.alerts, row.alert_pct) == (len(mine), above, pytest.approx(100 * above / len(mine)) if mine else None)
    empty = anomaly.threshold_review(spark.createDataFrame([], alerts.SCORES_SCHEMA), ["0.50"])
    assert [(r.slots, r.alerts, r.alert_pct) for r in empty.collect()] == [(0, 0, None)] * 6


def test_sessions_end_after_more_than_thirty_minutes_and_may_cross_midnight(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}")
    # Made-up events of one user: a gap of exactly 30 minutes, one a microsecond longer, and a session over midnight.
    times = [at("01 10:00:00"), at("01 10:30:00"), at("01 11:00:00.000001"), at("01 23:50:00"), at("02 00:10:00")]
    feed = spark.createDataFrame([(1, 1, "view", t, 0, 30, "iOS", 1, t) for t in times], schemas.FEED_LOG)
    messages = spark.createDataFrame([(1, 2, at("02 00:05:00"), 0, 30, "iOS", at("02 00:05:00"))], schemas.MESSAGE_LOG)
    rows = audience.service_sessions(feed, messages, "2026-03-01", "2026-03-02").collect()
    assert [r.asDict() for r in rows] == [{"date": dt.date(2026, 3, 1), "users": 1, "sessions": 3, "feed_only": 2, "messenger_only": 0, "both": 1, "mean_seconds": 1000.0}]
    # A busy user's rows are merged before they are sorted.
    busy = spark.range(50_000).select(F.lit(7).cast("long").alias("user_id"), F.expr("timestamp_ntz'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, id / 1000)").alias("time"), F.lit(True).alias("on_feed"))
    assert audience.user_sessions(busy).count() == 1
