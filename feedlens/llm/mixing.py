"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import fresh, written

#: Sources whose rates are broadcast; more than that are joined by shuffle.
BROADCAST_SOURCES = 100_000


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... of mean ``rate``, far into the tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone, so a retried task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame, source_col: str, text_col: str, weights: Mapping[str, float] | None, smoothing: float, size: float
) -> DataFrame:
    """Mean repetitions of a document per source, so that each source's share of characters meets its weight."""
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(F.col(text_col)), F.lit(0))).cast("double").alias("chars")
    )
    if weights is None:
        weight = F.pow("chars", F.lit(smoothing))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in (str(pair[0]), float(pair[1]))]
        known = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(known[F.col("source").cast("string")], F.lit(0.0))
    weighed = written(sources.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(F.lit(0.0))), "sources")
    total = weighed.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.coalesce(F.try_divide(F.col("weight") * size * F.col("all_chars"), F.col("all_weight") * F.col("chars")), F.lit(0.0))
    return weighed.join(F.broadcast(total)).select("source", rate.alias("rate"), poisson_steps(rate).alias("steps"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.5,
    size: float = 1.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` repeated so that each source's share of characters meets its weight, in random order.

    ``weights`` maps sources to relative weights; a source without one is left out.  Without
    ``weights``, a source weighs its size to the power ``smoothing``, which lifts small
    sources.  ``size`` is the expected size of the result as a multiple of the input.  Every
    document draws its count from a Poisson distribution seeded by ``seed`` and its id, or by
    its text where the id is NULL.

    NULL is a source of its own (it has no weight when ``weights`` are given).  Repeated rows
    draw the same count.  A source of empty texts only can't meet a weight and is left out.
    ``copy_col`` names a column to add with the number of the copy, from 1.
    """
    rates = written(repetition_rates(docs, source_col, text_col, weights, smoothing, size), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copy, order, steps = copy_col or fresh(docs, "copy"), fresh(docs, "order"), fresh(docs, "steps")
    rates = rates.select(F.col("source").alias(fresh(docs, "mix_source")), F.col("steps").alias(steps))
    # Hashes pass over NULLs, so the text counts only where there is no id.
    identity = [F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
    drawn = uniform(F.lit(seed), *identity)
    count = F.size(F.filter(F.col(steps), lambda step: step <= drawn))
    copies = (
        docs.join(rates, docs[source_col].eqNullSafe(rates[rates.columns[0]]))
        .where(count > 0)
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), count)).alias(copy))
    )
    shuffled = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), *identity, F.col(copy)))
    mixed = shuffled.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
    return mixed if copy_col else mixed.drop(copy)
