"""Connected components of a graph of links, by repeated shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node in ``links`` (columns a, b).

    Each round points every node's larger neighbours, then the node itself, at the smallest
    node it knows.  The links end as stars around the smallest node of each component.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(narrow.unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
