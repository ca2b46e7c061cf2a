"""The command-line runner finds every job and passes parameters through."""

import os

from feedlens.__main__ import _value, jobs, main
from tests.conftest import data_root


def test_every_job_is_listed_with_a_description():
    found = jobs()
    for name in ("feed_daily_report", "ab_test_report", "alert_report", "stream_slots", "dashboard_feed_weekly"):
        assert name in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_parameters_parse_as_json_or_text():
    assert _value("4102") == 4102
    assert _value("2026-03-08 11:00:00") == "2026-03-08 11:00:00"
    assert _value('{"processingTime": "15 minutes"}') == {"processingTime": "15 minutes"}


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "kpis")
    data = os.path.join(data_root(), "sf0.001")
    assert main(["run", "feed_daily_kpis", data, "--param", "days=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() <= 3
