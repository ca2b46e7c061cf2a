"""Declared schemas of the event logs and the experiment registry."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("insert_time", T.TimestampNTZType()),
    ]
)

# The message log spells the receiver column "reciever_id"; reads rename it.
MESSAGE_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reciever_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("insert_time", T.TimestampNTZType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
