"""Laws and bounds of queries whose output has no fixed SQL form."""

import math
import os

import pytest
from pyspark.sql import functions as F
from feedlens.plans import alerts, experiments, feed_reports, ingest, product_reports, workspace
from feedlens.plans.workspace import Workspace


def test_bucket_totals_equal_arm_totals(spark, sf001):
    buckets = experiments.bucket_ctr(spark, sf001).groupBy("exp_group").agg(F.sum("users"), F.sum("likes"), F.sum("views"))
    arms = experiments.pooled_ctr(spark, sf001).select("exp_group", "users", "likes", "views")
    assert sorted(map(tuple, buckets.collect())) == sorted(map(tuple, arms.collect()))
    hb = experiments.hash_buckets(spark, sf001)
    assert hb.where((F.col("bucket") < 0) | (F.col("bucket") > 49)).count() == 0


def test_linearized_control_sums_to_zero(spark, sf001):
    lin = experiments.linearized_likes(spark, sf001)
    sums = lin.where(
        ((F.col("experiment_id") == 4103) & (F.col("exp_group") == 0)) | ((F.col("experiment_id") == 4102) & (F.col("exp_group") == 1))
    ).groupBy("experiment_id").agg(F.sum("linearized").alias("s")).collect()
    assert len(sums) == 2 and all(abs(r["s"]) < 1e-6 for r in sums)


def test_bootstrap_difference_summary(spark, sf001):
    r = experiments.bootstrap_difference(spark, sf001).collect()[0]
    assert r["replicates"] == 2000
    assert r["ci_low"] <= r["mean_diff"] <= r["ci_high"]
    assert 0.0 <= r["share_positive"] <= 1.0


def test_aa_draws_are_uniform_members(spark, sf001):
    draws = experiments.aa_resample(spark, sf001)
    assert draws.count() == 10000 * 2 * 500
    assert draws.select("replicate", "exp_group", "draw").distinct().count() == 10000 * 2 * 500
    units = experiments.user_metrics(spark, sf001, 4101).where(F.col("ctr").isNotNull())
    sizes = {r["exp_group"]: r["n"] for r in units.groupBy("exp_group").agg(F.count("*").alias("n")).collect()}
    shares = draws.groupBy("exp_group", "user_id").agg(F.count("*").alias("k"))
    joined = shares.join(units.select("exp_group", "user_id"), ["exp_group", "user_id"], "left_anti")
    assert joined.count() == 0
    total = 10000 * 500
    for r in shares.collect():
        p = 1.0 / sizes[r["exp_group"]]
        assert abs(r["k"] - total * p) <= 5 * math.sqrt(total * p * (1 - p))


def test_aa_reports_agree(spark, sf001):
    pv = experiments.aa_pvalues(spark, sf001)
    assert pv.count() == 10000
    assert pv.where((F.col("n_treatment") != 500) | (F.col("n_control") != 500)).count() == 0
    rejected = pv.where(F.col("p_value") <= 0.05).count()
    report = experiments.aa_test_report(spark, sf001).collect()[0]
    assert report["false_positive_pct"] == pytest.approx(100.0 * rejected / 10000)
    hist = experiments.aa_pvalue_histogram(spark, sf001).collect()
    assert len(hist) == 50 and sum(r["count"] for r in hist) == pv.where(F.col("p_value").isNotNull()).count()
    assert [r["lower"] for r in sorted(hist, key=lambda r: r["bin"])][:3] == pytest.approx([0.0, 0.02, 0.04])
    second = experiments.aa_false_positive_rate(spark, sf001).collect()[0]
    assert second["experiment_id"] == 4105 and second["replicates"] == 10000
    assert second["false_positive_pct"] == pytest.approx(second["rejected"] / 100.0)


def test_ab_battery_is_consistent(spark, sf001):
    ab = {(r["variant"], r["test"], r["alternative"]): r for r in experiments.ab_test_report(spark, sf001).collect()}
    assert len(ab) == 10
    welch = {r["alternative"]: r for r in experiments.welch_ctr(spark, sf001).collect()}
    assert ab[("ctr", "welch", "less")]["statistic"] == pytest.approx(welch["less"]["t"])
    assert ab[("ctr", "welch", "less")]["p_value"] == pytest.approx(welch["less"]["p_value"])
    mw = {r["alternative"]: r for r in experiments.mann_whitney_bucketed(spark, sf001).collect()}
    assert ab[("bucket_ctr", "mann_whitney", "greater")]["p_value"] == pytest.approx(mw["greater"]["p_value"])
    multi = experiments.multi_experiment_ab_report(spark, sf001)
    assert sorted(r["experiment_id"] for r in multi.select("experiment_id").distinct().collect()) == [4102, 4103, 4104]
    mine = {(r["variant"], r["test"], r["alternative"]): r["p_value"] for r in multi.where("experiment_id = 4102").collect()}
    assert mine == pytest.approx({k: v["p_value"] for k, v in ab.items()})


def test_linearization_report_matches_tests(spark, sf001):
    rep = {r["experiment_id"]: r for r in experiments.linearization_report(spark, sf001).collect()}
    lin = {(r["experiment_id"], r["alternative"]): r["p_value"] for r in experiments.welch_linearized(spark, sf001).collect()}
    welch = {r["alternative"]: r["p_value"] for r in experiments.welch_ctr(spark, sf001).collect()}
    assert rep[4102]["p_linearized"] == pytest.approx(lin[(4102, "two-sided")])
    assert rep[4102]["p_ctr"] == pytest.approx(welch["two-sided"])


def test_scan_splits_input(spark, sf001):
    valid = ingest.feed_scan(spark, sf001).count()
    ws = Workspace(spark, sf001)
    quarantine = spark.read.parquet(ws.out("quarantine")).where("source = 'feed_actions'")
    assert valid + quarantine.count() == ws.feed().count()
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"reset_clock", "unknown_user", "bad_action"}


def test_contacts_approx_within_bounds(spark, sf001):
    approx = product_reports.contacts_approx(spark, sf001)
    exact = product_reports.messenger_user_daily(spark, sf001)
    j = approx.alias("a").join(exact.alias("e"), ["date", "user_id"])
    assert j.count() == exact.count() == approx.count()
    errs = []
    for r in j.select("a.users_sent", "e.users_sent", "a.users_received", "e.users_received").collect():
        for a, e in ((r[0], r[1]), (r[2], r[3])):
            if e <= 1:
                assert a == e
            else:
                assert abs(a - e) <= 0.15 * e
                errs.append(abs(a - e) / e)
    assert not errs or sum(errs) / len(errs) <= 0.05


def test_csv_roundtrip_equals_ranking(spark, sf001):
    back = sorted(map(tuple, product_reports.csv_roundtrip(spark, sf001).collect()))
    direct = sorted(map(tuple, product_reports.top_users(spark, sf001).collect()))
    assert back == direct and len(back) == 30


def test_outbox_rerun_replaces(spark, sf001):
    rows = sorted(map(tuple, product_reports.report_outbox(spark, sf001).collect()))
    assert [r[2] for r in rows] == [0, 1, 2, 3]
    assert [r[3] for r in rows] == ["text", "table", "csv", "csv"]
    assert rows[2][5].splitlines()[0] == "rank,user_id,views,likes,messages_sent,users_received,users_sent,ctr"
    feed = feed_reports.feed_daily_report(spark, sf001).collect()
    again = feed_reports.feed_daily_report(spark, sf001).collect()
    assert sorted(map(tuple, feed)) == sorted(map(tuple, again)) and len(feed) == 2


def test_backfill_agrees_with_daily_kpis(spark, sf001):
    back = feed_reports.feed_report_backfill(spark, sf001)
    assert back.groupBy("date").agg(F.countDistinct("dau", "views", "likes").alias("k")).where("k > 1").count() == 0
    one = back.where(F.col("as_of") == F.lit("2026-03-08 11:00:00").cast("timestamp_ntz")).drop("as_of")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, feed_reports.feed_daily_kpis(spark, sf001).collect()))


def test_store_replay_equals_daily_runs(spark, sf0001, tmp_path):
    ws = Workspace(spark, sf0001)
    feed = ws.feed()
    import datetime as dt

    seq = str(tmp_path / "seq")
    for d in range(12):
        day = dt.date(2026, 2, 3) + dt.timedelta(days=d)
        feed_reports.update_user_day_store(feed, seq, dt.datetime.combine(day, dt.time(11)))
    replay = str(tmp_path / "replay")
    feed_reports.replay_user_day_store(feed, replay, "2026-02-03", "2026-02-14")
    a = sorted(map(tuple, spark.read.parquet(seq).select(*feed_reports.STORE_SCHEMA.fieldNames()).collect()), key=repr)
    b = sorted(map(tuple, spark.read.parquet(replay).select(*feed_reports.STORE_SCHEMA.fieldNames()).collect()), key=repr)
    assert a == b and len(a) > 0


def test_alert_report_shape(spark, sf001):
    rep = alerts.alert_report(spark, sf001).collect()
    assert sorted(r["metric"] for r in rep) == sorted(["users", "views", "likes", "ctr", "messages_sent", "messages_received"])
    for r in rep:
        assert r["score"] is None or r["score"] == 0.5 or 0 < r["score"] < 1
        assert r["is_alert"] == (r["score"] is not None and r["score"] > 0.5)
    flagged = {r["metric"] for r in rep if r["is_alert"]}
    assert {r["metric"] for r in alerts.alert_messages(spark, sf001).collect()} == flagged
    ctx = alerts.alert_context(spark, sf001).collect()
    assert {r["metric"] for r in ctx} == flagged
    assert all(1 <= r["position"] <= 20 for r in ctx)


def test_anomaly_backfill_history_rule(spark, sf001):
    scores = alerts.anomaly_scores(spark, sf001)
    from pyspark.sql import Window

    w = Window.partitionBy("metric").orderBy("slot")
    ranked = scores.withColumn("i", F.row_number().over(w))
    assert ranked.where((F.col("i") <= 19) & F.col("score").isNotNull()).count() == 0
    assert ranked.where((F.col("i") > 19) & F.col("score").isNull()).count() == 0


def test_feed_scan_plan_pushes_filters(spark, sf001):
    plan = feed_reports.feed_daily_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in plan


def partitioned_logs(spark, source, folder, column, by):
    """A copy of the logs with both partitioned by a date column named ``column``."""
    for name in ("feed_actions", "message_actions"):
        log = spark.read.parquet(f"{source}/{name}.parquet")
        log.withColumn(column, F.to_date(by)).write.partitionBy(column).parquet(str(folder / f"{name}.parquet"))
    spark.read.parquet(f"{source}/experiments.parquet").write.parquet(str(folder / "experiments.parquet"))


def test_logs_partitioned_by_arrival_keep_their_late_rows(spark, sf001, tmp_path):
    partitioned_logs(spark, sf001, tmp_path, "dt", "insert_time")
    for job in (feed_reports.feed_daily_kpis, product_reports.messages_sent_daily):
        assert sorted(map(tuple, job(spark, str(tmp_path)).collect()), key=repr) == sorted(map(tuple, job(spark, sf001).collect()), key=repr)


def test_approximate_contacts_stay_close_to_exact_counts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = Workspace(spark, data).messages().groupBy(F.to_date("time").alias("date"), "user_id").agg(F.count_distinct("receiver_id").alias("exact"))
    found = product_reports.contacts_approx(spark, data).where("messages_sent > 0").join(exact, ["date", "user_id"])
    assert found.count() > 0 and found.where("abs(users_sent - exact) > 0.15 * exact").count() == 0


def test_logs_partitioned_by_a_named_event_date_are_pruned(spark, sf0001, tmp_path, monkeypatch):
    folder = tmp_path
    partitioned_logs(spark, sf0001, folder, "date", "time")
    plain = {job: sorted(map(tuple, job(spark, sf0001).collect())) for job in (feed_reports.feed_daily_kpis, experiments.user_metrics)}
    columns = ingest.feed_scan(spark, sf0001).columns
    monkeypatch.setattr(workspace, "event_date_column", lambda _: "date")
    got = feed_reports.feed_daily_kpis(spark, str(folder))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert sorted(map(tuple, got.collect())) == plain[feed_reports.feed_daily_kpis]
    assert ingest.feed_scan(spark, str(folder)).columns == columns
    units = experiments.user_metrics(spark, str(folder))
    assert sorted(map(tuple, units.collect())) == plain[experiments.user_metrics]


def test_scan_refuses_a_mismatched_schema(spark, tmp_path):
    import datetime as dt

    from feedlens.sources.logs import SchemaMismatch, scan_feed

    # Made-up rows for the test: the action column is missing, and user_id is a string.
    t = dt.datetime(2026, 3, 7, 9)
    bad = spark.createDataFrame([("u1", 1, t, 0, 30, "iOS", 1, t)], "user_id string, post_id long, time timestamp_ntz, gender int, age int, os string, exp_group int, insert_time timestamp_ntz")
    path = str(tmp_path / "feed_actions.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        scan_feed(spark, path)
    assert "missing column action" in str(err.value) and "column user_id is string" in str(err.value)


def test_sql_source_runs_caller_sql(spark, sf001):
    default = ingest.sql_source(spark, sf001)
    assert {"date", "feed_users", "feed_rows", "senders", "messages"} == set(default.columns)
    total = ingest.sql_source(spark, sf001, "SELECT count(*) AS n FROM feed_actions").collect()[0]["n"]
    assert total == sum(r["feed_rows"] for r in default.collect())
    joined = ingest.sql_source(
        spark, sf001, "SELECT e.experiment_id, count(*) AS n FROM feed_actions f JOIN experiments e ON f.exp_group = e.control_group GROUP BY 1"
    )
    assert {r["experiment_id"] for r in joined.collect()} == {4101, 4102, 4103, 4104, 4105, 4106}


@pytest.mark.parametrize(
    "job, scans_logs",
    [
        (feed_reports.post_metrics, True),
        (feed_reports.feed_user_daily, True),
        (product_reports.product_user_daily, True),
        (product_reports.messenger_user_daily_by_user, True),
        (product_reports.product_user_daily_any, True),
        (experiments.user_metrics, False),
        (experiments.bucket_ctr, False),
    ],
)
def test_data_sized_plans_never_use_one_partition(spark, sf001, job, scans_logs):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    if scans_logs:
        assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_backfill_and_daily_report_publish_the_same_partition(spark, sf001):
    from feedlens.sources.sinks import read_outbox

    daily = sorted(map(tuple, feed_reports.feed_daily_report(spark, sf001).collect()))
    feed_reports.feed_report_backfill(spark, sf001).count()
    stored = read_outbox(spark, Workspace(spark, sf001).out("outbox"), "feed", "2026-03-08 11:00:00")
    assert sorted(map(tuple, stored.collect())) == daily
    runs = read_outbox(spark, Workspace(spark, sf001).out("outbox"), "feed").select("as_of").distinct().count()
    assert runs == 29
