"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times whose mean is its source's repetition
rate: the source's target share over its present share. The number comes from inverting
the Poisson distribution at a uniform value hashed from the seed and the document's id, so
a rerun gives the same mixture and documents need no knowledge of each other.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import keep

#: Poisson means above this are drawn as a sum of several draws.
_MEAN_PER_DRAW = 32.0
#: Copies of a document that one task makes.
COPIES_PER_TASK = 128


def source_rates(docs: DataFrame, weights: dict[str, float] | None, size: float, source_column: str) -> DataFrame:
    """``source``, ``rate``: how often a document of each source is repeated on average.

    ``weights`` gives relative target shares; sources it does not name, and null, get
    weight 1, so None asks for equal shares. ``size`` is the mixture's expected number of
    documents relative to the input.
    """
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    weight = F.lit(1.0)
    for name, value in (weights or {}).items():
        weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighed = keep(counts.withColumn("weight", weight), "source-counts")
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["n"] or not total["weight"]:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    return weighed.select(
        "source", (F.col("weight") / F.lit(total["weight"]) * F.lit(size * total["n"]) / F.col("n")).alias("rate")
    )


def _quantiles(mean: pd.Series) -> pd.Series:
    """For each mean, the Poisson distribution's cumulative probabilities up to 1."""

    def up_to_one(m: float) -> list[float]:
        p = total = math.exp(-m)
        found = [total]
        while p > 1e-17 or len(found) <= m:
            p *= m / len(found)
            total += p
            found.append(total)
        return found

    return mean.map(up_to_one)


def _uniform(*key: Column) -> Column:
    """A value in [0, 1) from the key's hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    size: float = 1.0,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str = "copy",
) -> DataFrame:
    """The mixture: every input column and ``copy`` (from 1), in globally shuffled order.

    A document absent from the result drew zero. A null source is a source like others;
    null and empty texts are mixed like any document. Rows that repeat an id, and all rows
    without one, draw the same number. Sources weigh the same by default, so documents of a
    very small source then repeat very often; give ``weights`` to prevent it. An input column named like ``copy_column`` is replaced. No rows give no rows.
    """
    table = F.pandas_udf(_quantiles, "array<double>")
    draws = F.greatest(F.ceil(F.col("rate") / _MEAN_PER_DRAW), F.lit(1)).cast("int")
    rates = keep(
        source_rates(docs, weights, size, source_column).select(
            F.col("source").alias("_source"), draws.alias("_draws"), table(F.col("rate") / draws).alias("_quantiles")
        ),
        "source-rates",
    )

    def drawn(k: Column) -> Column:
        at = _uniform(F.lit(seed), F.col("id"), k)
        return F.size(F.filter("_quantiles", lambda q: q <= at))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, k: n + drawn(k))
    columns = [c for c in docs.columns if c != copy_column]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    drawn = rows.join(rates, rows["source"].eqNullSafe(rates["_source"])).select("row", "id", count.alias("count"))
    copies = drawn.where(F.col("count").between(1, COPIES_PER_TASK)).select("row", "id", _numbers(F.lit(1), F.col("count")))
    if not rates.where(F.col("_draws") * _MEAN_PER_DRAW > COPIES_PER_TASK / 4).isEmpty():
        # Documents of rare sources may repeat very often; several tasks make their copies.
        last = F.least(F.col("first") + (COPIES_PER_TASK - 1), F.col("count"))
        copies = copies.union(
            drawn.where(F.col("count") > COPIES_PER_TASK)
            .select("*", F.explode(F.sequence(F.lit(1), F.col("count"), F.lit(COPIES_PER_TASK))).alias("first"))
            .repartition("id", "first").select("row", "id", _numbers(F.col("first"), last))
        )
    order = F.xxhash64(F.lit(seed + 1), "id", "number")
    return (
        copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
        .select("row.*", F.col("number").alias(copy_column))
    )


def _numbers(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last)).alias("number")
