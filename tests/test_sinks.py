"""Sinks: CSV bodies parse back exactly, and partition overwrites replace instead of append."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from feedlens.sources.sinks import csv_body, read_outbox, publish


def test_csv_body_round_trips_awkward_text(spark):
    # Made-up values for the test: separators, quotes, line breaks, non-ASCII text and NULLs.
    rows = [
        (1, 'plain', 0.1, dt.date(2026, 3, 7)),
        (2, 'comma, inside', None, dt.date(2026, 3, 8)),
        (3, 'quote " inside', 1e-7, None),
        (4, 'line\nbreak', 123456789.125, dt.date(2026, 3, 9)),
        (5, 'Привет, мир', -0.0, dt.date(2026, 3, 10)),
        (6, None, 2.5, dt.date(2026, 3, 11)),
    ]
    df = spark.createDataFrame(rows, "k int, text string, x double, d date")
    body = csv_body(df, ["k"]).collect()[0]["body"]
    parsed = list(csv.reader(io.StringIO(body)))
    assert parsed[0] == ["k", "text", "x", "d"]
    assert [int(r[0]) for r in parsed[1:]] == [1, 2, 3, 4, 5, 6]
    assert [r[1] for r in parsed[1:]] == ["plain", "comma, inside", 'quote " inside', "line\nbreak", "Привет, мир", ""]
    assert [float(r[2]) if r[2] else None for r in parsed[1:]] == [0.1, None, 1e-7, 123456789.125, -0.0, 2.5]
    assert parsed[3][3] == "" and parsed[1][3] == "2026-03-07"


def test_empty_table_gives_header_only(spark):
    df = spark.createDataFrame([], "k int, v double")
    assert csv_body(df, ["k"]).collect()[0]["body"] == "k,v\n"


def test_publish_replaces_only_its_partition(spark, tmp_path):
    outbox = str(tmp_path / "outbox")

    def parts(report, as_of, bodies):
        rows = [(report, dt.datetime.fromisoformat(as_of), i, "text", f"p{i}", b) for i, b in enumerate(bodies)]
        return spark.createDataFrame(rows, "report string, as_of timestamp_ntz, seq int, kind string, name string, body string")

    publish(parts("feed", "2026-03-07 11:00:00", ["a", "b", "c"]), outbox)
    publish(parts("feed", "2026-03-08 11:00:00", ["x"]), outbox)
    publish(parts("feed", "2026-03-07 11:00:00", ["a2"]), outbox)
    first = read_outbox(spark, outbox, "feed", "2026-03-07 11:00:00").collect()
    assert [(r["seq"], r["body"]) for r in first] == [(0, "a2")]
    assert read_outbox(spark, outbox, "feed", "2026-03-08 11:00:00").select("body").collect()[0][0] == "x"
    assert read_outbox(spark, outbox).where(F.col("report") == "feed").count() == 2
