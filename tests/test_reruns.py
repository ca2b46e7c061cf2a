"""Reruns replace what they cover, and experiment jobs read only what they need."""

import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments as exp_ops
from feedlens.operators import anomaly
from feedlens.operators import user_history
from feedlens.plans import alerts, dashboards, experiments, feed_reports, ingest
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import publish_run, read_outbox, replace_partition


def test_an_empty_rerun_clears_its_partition_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "x int, reason string")
    for source in ("one", "two"):
        replace_partition(rows, str(tmp_path / "t"), source=source)
    replace_partition(rows.limit(0), str(tmp_path / "t"), source="one")
    assert [r.source for r in spark.read.parquet(str(tmp_path / "t")).collect()] == ["two"]


def test_a_rerun_without_alerts_clears_the_earlier_ones(spark, tmp_path):
    parts = spark.sql("SELECT 'alerts' report, timestamp_ntz'2026-03-08 11:00:00' as_of, 0 seq, 'text' kind, 'ctr' name, 'made up' body")
    outbox = str(tmp_path / "outbox")
    publish_run(parts, outbox, "alerts", "2026-03-08 11:00:00")
    assert read_outbox(spark, outbox, "alerts", "2026-03-08 11:00:00").count() == 1
    publish_run(parts.limit(0), outbox, "alerts", "2026-03-08 11:00:00")
    assert read_outbox(spark, outbox, "alerts", "2026-03-08 11:00:00").count() == 0


def test_experiment_units_do_not_read_posts(spark, sf0001):
    ws = Workspace(spark, sf0001)
    one = exp_ops.experiment_units(ws.feed(), exp_ops.experiment_spec(ws.experiments(), 4102))
    for units in (one, exp_ops.registry_units(ws.feed(), ws.experiments())):
        assert "post_id" not in units._jdf.queryExecution().executedPlan().toString()


def test_bootstrap_tests_match_a_plain_calculation(spark, sf0001):
    draws = experiments.poisson_bootstrap(spark, sf0001, replicates=50).where(F.col("ctr").isNotNull()).collect()
    control, treatment = ([r.ctr for r in draws if r.exp_group == arm] for arm in (1, 2))
    mean = lambda x: sum(x) / len(x)
    error = lambda x: sum((v - mean(x)) ** 2 for v in x) / (len(x) - 1) / len(x)
    t = (mean(treatment) - mean(control)) / math.sqrt(error(treatment) + error(control))
    u = sum((a > b) + (a == b) / 2 for a in treatment for b in control)
    found = experiments.bootstrap_tests(spark, sf0001, replicates=50).collect()
    assert {r.test for r in found} == {"welch", "mann_whitney"}
    for row in found:
        assert row.statistic == pytest.approx(t if row.test == "welch" else u)


def test_scoring_a_short_period_keeps_older_scores(spark, sf0001):
    everything = alerts.anomaly_scores(spark, sf0001).count()
    alerts.anomaly_scores(spark, sf0001, since="2026-03-07 00:00:00")
    stored = spark.read.parquet(Workspace(spark, sf0001).out("slot_scores"))
    assert stored.count() == everything == stored.select("metric", "slot").distinct().count()


def test_a_fall_to_zero_raises_an_alert(spark):
    # Made-up slots: steady traffic in both services, then no messages in the last slot.
    slots = spark.range(30).selectExpr(
        "timestamp_ntz'2026-03-08 00:00:00' + make_dt_interval(0, 0, int(id) * 15) AS slot", "100 + id % 7 AS feed_users", "200 + id % 5 AS views",
        "40 + id % 3 AS likes", "0.2D AS ctr", "if(id = 29, 0, 50 + id % 4) AS messages_sent", "if(id = 29, 0, 50 + id % 4) AS messages_received",
    )
    latest = {r.metric: r for r in anomaly.detect_alerts(slots).collect()}
    assert latest["messages_sent"].is_alert and latest["messages_sent"].value == 0 and latest["messages_sent"].deviation == 100
    assert not any(r.is_alert for r in anomaly.detect_alerts(slots, threshold=1.0).collect())
    context = anomaly.alert_context(anomaly.metric_series(slots), anomaly.detect_alerts(slots), 3).where("metric = 'messages_sent'")
    assert [(r.position, r.value) for r in context.orderBy("position").collect()] == [(1, 53.0), (2, 50.0), (3, 0.0)]


def test_a_scan_reads_its_log_once_and_counts_every_row(spark, sf0001):
    ws = Workspace(spark, sf0001)
    valid = ingest.feed_scan(spark, sf0001).count()
    counts = {r.outcome: r.rows for r in spark.read.parquet(ws.out("scan_counts")).where("source = 'feed_actions'").collect()}
    bad = {r.reason: r["count"] for r in spark.read.parquet(ws.out("quarantine")).where("source = 'feed_actions'").groupBy("reason").count().collect()}
    assert counts == {"valid": valid, **bad} and sum(counts.values()) == ws.feed().count()


def test_a_rerun_empties_dates_that_lost_their_rows(spark, sf0001, tmp_path):
    feed, store = Workspace(spark, sf0001).feed(), str(tmp_path / "store")
    feed_reports.update_user_day_store(feed, store, "2026-02-12 11:00:00")
    day = F.to_date("time") == F.lit("2026-02-10").cast("date")
    feed_reports.update_user_day_store(feed.where(~day), store, "2026-02-12 11:00:00")
    dates = {str(r.date) for r in spark.read.schema(feed_reports.STORE_SCHEMA).parquet(store).select("date").distinct().collect()}
    assert dates == {f"2026-02-{d:02d}" for d in range(4, 12) if d != 10}


def test_a_backfill_over_silent_days_publishes_empty_trends(spark, sf0001):
    feed_reports.feed_report_backfill(spark, sf0001, "2026-01-20", "2026-01-21")
    for as_of in ("2026-01-20 11:00:00", "2026-01-21 11:00:00"):
        parts = read_outbox(spark, Workspace(spark, sf0001).out("outbox"), "feed", as_of).orderBy("seq").collect()
        assert [(p.kind, p.name) for p in parts][1] == ("table", "trend") and parts[1].body == "panel,series,date,value\n"


def test_return_forecasts_beat_the_overall_share(spark, sf001):
    rows = dashboards.return_forecast(spark, sf001).collect()
    ws = Workspace(spark, sf001)
    week = lambda log: {r.user_id for r in log.where("time >= '2026-03-02' AND time < '2026-03-09'").select("user_id").distinct().collect()}
    back = week(ws.feed()) | week(ws.messages())
    share = sum(r.user_id in back for r in rows) / len(rows)
    loss = lambda chance: -sum(math.log(chance(r) if r.user_id in back else 1 - chance(r)) for r in rows)
    assert all(0 < r.p_return < 1 for r in rows) and loss(lambda r: r.p_return) < loss(lambda r: share)
    # Nothing that happened or arrived later may bear on the forecast.
    early = lambda log: log.where("insert_time < '2026-03-02'")
    again = user_history.return_forecast(early(ws.feed()), early(ws.messages()), "2026-02-02", "2026-03-02 00:00:00").collect()
    assert sorted(again) == sorted(rows)
