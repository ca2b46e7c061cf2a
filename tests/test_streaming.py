"""Streams equal their batch form, and a restart neither repeats nor loses slots or scores."""

import os
import re
import shutil
import time

import pytest
from pyspark.sql import functions as F

from feedlens.operators import anomaly
from feedlens.plans.streams import STREAM_SLOTS_SQL, start_alerts
from feedlens.sources import schemas
from feedlens.sources.logs import SchemaMismatch
from feedlens.streaming.alerts import run_alert_stream
from feedlens.streaming.slots import read_slot_table, run_slot_stream
from tests.conftest import duck_rows, rows_of


UNTIL = "2026-03-08 23:00:00"


def _land(spark, src, dest, table, cuts):
    """Copy a log into a landing folder as one file per arrival period, in arrival order."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("insert_time") >= F.lit(bounds[i]).cast("timestamp_ntz"))
        if bounds[i + 1] is not None:
            part = part.where(F.col("insert_time") < F.lit(bounds[i + 1]).cast("timestamp_ntz"))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, table, f"part-{i:03d}"))


def _move_in(src_root, dest_root, table, names):
    """Let periods arrive: copy each period's single parquet file into the watched folder.

    Files get ages a minute apart, as streams read the oldest first and copies made at once may have equal ones.
    """
    for name in names:
        folder = os.path.join(src_root, table, name)
        (part,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        landed = os.path.join(dest_root, table, f"{name}.parquet")
        shutil.copyfile(os.path.join(folder, part), landed)
        age = time.time() - 3600 + 60 * int(name.removeprefix("part-"))
        os.utime(landed, (age, age))


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("landing")
    staged = str(base / "staged")
    cuts = ["2026-02-10", "2026-02-20", "2026-03-01", "2026-03-08 12:00:00"]
    for table in ("feed_actions", "message_actions"):
        _land(spark, sf001, staged, table, cuts)
    return base, staged, len(cuts) + 1


def test_slot_stream_restart_matches_batch(spark, sf001, landing):
    base, staged, parts = landing
    live = str(base / "live")
    for table in ("feed_actions", "message_actions"):
        os.makedirs(os.path.join(live, table), exist_ok=True)
    names = [f"part-{i:03d}" for i in range(parts)]
    out, cp = str(base / "slots"), str(base / "cp")
    args = (os.path.join(live, "feed_actions"), os.path.join(live, "message_actions"), out, cp, "2026-02-02 00:00:00")
    for table in ("feed_actions", "message_actions"):
        _move_in(staged, live, table, names[:2])
    run_slot_stream(spark, *args, until=UNTIL)
    first = read_slot_table(spark, out).count()
    run_slot_stream(spark, *args, until=UNTIL)
    assert read_slot_table(spark, out).count() == first
    store, scores, outbox = str(base / "store"), str(base / "scores"), str(base / "outbox")
    alert_args = (out, store, scores, outbox, str(base / "cp_alerts"))
    run_alert_stream(spark, *alert_args)
    early = spark.read.parquet(scores).count()
    assert 0 < early
    for table in ("feed_actions", "message_actions"):
        _move_in(staged, live, table, names[2:])
    run_slot_stream(spark, *args, until=UNTIL)
    got = read_slot_table(spark, out)
    cols, expected = duck_rows(sf001, STREAM_SLOTS_SQL)
    assert got.columns == cols
    assert rows_of(got) == expected

    run_alert_stream(spark, *alert_args)
    streamed = spark.read.parquet(scores).select("metric", "slot", "value", "score", "is_alert")
    series_slots = got.where((F.col("views") > 0) & (F.col("messages_sent") > 0)).withColumn(
        "ctr", F.col("likes").cast("double") / F.col("views")
    )
    batch = anomaly.isolation_scores(anomaly.metric_series(series_slots))
    assert rows_of(streamed) == rows_of(batch)
    flagged = streamed.where("is_alert").count()
    assert spark.read.parquet(outbox).where("report = 'stream_alerts'").count() == flagged


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_slots_do_not_depend_on_the_session_time_zone(spark, sf001, zone):
    from feedlens.sources.logs import read_declared
    from feedlens.streaming.slots import slot_stream

    feed = read_declared(spark, f"{sf001}/feed_actions.parquet", schemas.FEED_LOG)
    messages = read_declared(spark, f"{sf001}/message_actions.parquet", schemas.MESSAGE_LOG)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = slot_stream(feed, messages, "2026-02-02 00:00:00").where(
            F.col("slot") + F.expr("INTERVAL 15 MINUTES") <= F.lit("2026-03-08 23:00:00").cast("timestamp_ntz")
        )
        rows = rows_of(got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, expected = duck_rows(sf001, STREAM_SLOTS_SQL)
    assert rows == expected


def test_a_log_that_lands_later_loses_nothing(spark, sf001, landing):
    base, staged, parts = landing
    live, out = str(base / "uneven"), str(base / "uneven_slots")
    names = [f"part-{i:03d}" for i in range(parts)]
    for table, first in (("feed_actions", 4), ("message_actions", 1)):
        os.makedirs(os.path.join(live, table))
        _move_in(staged, live, table, names[:first])
    args = (os.path.join(live, "feed_actions"), os.path.join(live, "message_actions"), out, str(base / "uneven_cp"), "2026-02-02 00:00:00")
    run_slot_stream(spark, *args, until=UNTIL)
    for table, first in (("feed_actions", 4), ("message_actions", 1)):
        _move_in(staged, live, table, names[first:])
    run_slot_stream(spark, *args, until=UNTIL)
    assert rows_of(read_slot_table(spark, out)) == duck_rows(sf001, STREAM_SLOTS_SQL)[1]


def test_a_first_run_in_several_batches_equals_the_batch_result(spark, sf001, landing):
    base, staged, parts = landing
    live, out = str(base / "bounded"), str(base / "bounded_slots")
    for table in ("feed_actions", "message_actions"):
        os.makedirs(os.path.join(live, table))
        _move_in(staged, live, table, [f"part-{i:03d}" for i in range(parts)])
    args = (os.path.join(live, "feed_actions"), os.path.join(live, "message_actions"), out, str(base / "bounded_cp"), "2026-02-02 00:00:00")
    query = run_slot_stream(spark, *args, until=UNTIL, max_files_per_trigger=1)
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == parts
    assert "rocksdb" in str(query.recentProgress[-1]["stateOperators"]).lower()
    assert rows_of(read_slot_table(spark, out)) == duck_rows(sf001, STREAM_SLOTS_SQL)[1]


def test_a_log_without_a_declared_column_is_refused(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/feed_actions.parquet").drop("action").write.parquet(str(tmp_path / "feed"))
    with pytest.raises(SchemaMismatch, match="action"):
        run_slot_stream(spark, str(tmp_path / "feed"), f"{sf0001}/message_actions.parquet", str(tmp_path / "out"), str(tmp_path / "cp"), "2026-02-02 00:00:00")


def test_a_live_run_scores_slots_until_it_is_stopped(spark, sf0001):
    scores, queries = start_alerts(spark, sf0001, since="2026-03-07 00:00:00", trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not any(p["numInputRows"] for p in queries[1].recentProgress):
            assert all(query.isActive for query in queries)
            time.sleep(1)
        assert spark.read.parquet(scores).count() > 0
    finally:
        for query in queries:
            query.stop()


def test_stream_state_does_not_hold_a_row_for_each_user(spark, tmp_path):
    at = F.lit("2026-03-01 10:05:00").cast("timestamp_ntz")
    users = spark.range(3000).select((F.col("id") % 1500).alias("user_id"), at.alias("time"), at.alias("insert_time"), F.lit("view").alias("action"))
    for name, schema in (("feed", schemas.FEED_LOG), ("messages", schemas.MESSAGE_LOG)):
        columns = [(F.col(f.name) if f.name in users.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        users.select(columns).coalesce(1).write.parquet(str(tmp_path / name))
    out = str(tmp_path / "slots")
    query = run_slot_stream(spark, str(tmp_path / "feed"), str(tmp_path / "messages"), out, str(tmp_path / "cp"), "2026-03-01 00:00:00")
    assert 0 < max(state["numRowsTotal"] for p in query.recentProgress for state in p["stateOperators"]) <= 64
    more = F.lit("2026-03-01 12:00:00").cast("timestamp_ntz")
    for name in ("feed", "messages"):
        later = spark.read.parquet(str(tmp_path / name)).limit(1).withColumns({"time": more, "insert_time": more})
        later.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    run_slot_stream(spark, str(tmp_path / "feed"), str(tmp_path / "messages"), out, str(tmp_path / "cp"), "2026-03-01 00:00:00")
    assert [tuple(r)[1:] for r in read_slot_table(spark, out).collect()] == [(1500, 3000, 0, 1500, 3000, 0)]


def test_slots_are_sorted_by_a_number_before_their_window(spark, sf0001):
    from feedlens.sources.logs import read_declared
    from feedlens.streaming.slots import slot_stream

    logs = [read_declared(spark, f"{sf0001}/{name}.parquet", schema) for name, schema in (("feed_actions", schemas.FEED_LOG), ("message_actions", schemas.MESSAGE_LOG))]
    plan = slot_stream(*logs, "2026-02-02 00:00:00")._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"ObjectHashAggregate\(keys=\[([^,\]]+), ", plan)
    assert keys and all(re.fullmatch(r"\w+#\d+L", key) for key in keys)
