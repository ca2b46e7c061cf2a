"""SQL access to the logs: registered views for caller-supplied queries, or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.logs import read_declared, read_experiments
from feedlens.sources import schemas
from feedlens.sources.tables import LogTables


def register_logs(spark: SparkSession, tables: LogTables, include_registry: bool = True) -> list[str]:
    """Register the logs (and the registry) as temporary views under their table names.

    The message view keeps its stored column name ``reciever_id`` so that SQL
    written against the source runs unchanged.
    """
    read_declared(spark, tables.feed, schemas.FEED_LOG, "feed_actions").createOrReplaceTempView("feed_actions")
    read_declared(spark, tables.messages, schemas.MESSAGE_LOG, "message_actions").createOrReplaceTempView("message_actions")
    names = ["feed_actions", "message_actions"]
    if include_registry:
        read_experiments(spark, tables.experiments).createOrReplaceTempView("experiments")
        names.append("experiments")
    return names


def read_query(spark: SparkSession, sql: str, jdbc: dict | None = None) -> DataFrame:
    """The result of ``sql`` as a DataFrame.

    Without ``jdbc`` the text runs in Spark SQL over registered views.  With
    ``jdbc`` (``url``, ``user``, ``password``, ``driver``, ...) it is pushed to
    the remote database as a subquery; the caller supplies the options.
    """
    if jdbc is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("query", sql)
    for key, value in jdbc.items():
        reader = reader.option(key, value)
    return reader.load()
