"""Mix sources to target weights by Poisson replication.

Every document gets a uniform number from a seeded hash of its row. The inverse of
the Poisson distribution with its source's mean repetition rate turns that number
into a count of copies. Copies are spread by another hash, which shuffles the
whole mixture. The same input and seed give the same mixture, also after a task
is run again.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fenceline.session import checkpoint_root

# Step lists of up to this many numbers in all (32 MB) are sent to every task; longer ones are joined by a shuffle.
BROADCAST_STEPS = 4_000_000


def poisson_steps(rate: float) -> list[float]:
    """``P(count <= k)`` for k = 0, 1, ... until it reaches 1 in double precision.

    The number of steps above a uniform number u is not a count; the number of
    steps at or below u is.
    """
    if not rate > 0:
        return [1.0]
    steps, total, k = [], 0.0, 0
    while total < 1 - 1e-15 and k <= rate + 12 * math.sqrt(rate) + 40:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
        k += 1
    return steps


@F.pandas_udf(ArrayType(DoubleType()))
def _steps(rates: pd.Series) -> pd.Series:
    return rates.map(poisson_steps)


def mix_sources(docs: DataFrame, weight: Column, seed: int = 0, size: float = 1.0,
                source_col: str = "source") -> DataFrame:
    """Repeat documents so that sources reach their target shares, in shuffled order.

    ``weight`` is computed from ``documents`` (rows of the source) and ``source``;
    shares are the weights over their sum, and the mixture has about ``size`` times
    as many rows as the input. Returns the input's columns; a document drawn n times
    appears n times. Rows without a source form a source of their own. A null or
    non-positive weight leaves a source out. Different rows are drawn independently, also
    without an id or with the same one; rows that are equal in every column get equal
    counts. Columns with maps don't count for this. An empty input gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # Each part gets its place, as a null leaves a hash unchanged.
    parts = [x for i, c in enumerate(docs.schema) if "map<" not in c.dataType.simpleString()
             for x in (F.lit(i), F.col(f"`{c.name}`"))]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), *parts).alias("draw"))
    sizes = rows.groupBy("source").agg(F.count("row").alias("documents"))
    sizes = sizes.withColumn("weight", F.greatest(F.coalesce(weight, F.lit(0)), F.lit(0)).cast("double")).checkpoint()
    total = sizes.agg(F.coalesce(F.try_divide(F.sum("documents") * F.lit(size), F.sum("weight")), F.lit(0.0)).alias("rows"),
                      F.coalesce(F.sum(F.col("weight") / F.col("documents")), F.lit(0.0)).alias("ratios"),
                      F.count("documents").alias("sources")).first()
    rates = sizes.select(F.col("source").alias("of"),
                         _steps(F.col("weight") * total["rows"] / F.col("documents")).alias("steps"))
    # A rate r has at most r + 12 * sqrt(r) + 41 steps, which is below 13 * r + 53.
    if 13 * total["rows"] * total["ratios"] + 53 * total["sources"] <= BROADCAST_STEPS:
        rates = F.broadcast(rates)
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    copies = (rows.join(rates, rows["source"].eqNullSafe(rates["of"])).withColumn("uniform", uniform)
              .withColumn("copies", F.expr("size(filter(steps, s -> s <= uniform))"))
              .where("copies > 0")
              .select("row", F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy", "zero"), "draw"))
    place = F.xxhash64("draw", "copy", F.lit("place"))
    return (copies.select("row", place.alias("place")).repartitionByRange("place").sortWithinPartitions("place")
            .select("row.*"))


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table with source shares drawn together: weights are row counts to the power 0.7."""
    return mix_sources(spark.read.parquet(f"{source}/documents.parquet"), F.pow("documents", F.lit(0.7)))
