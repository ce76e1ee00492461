"""Exact nearest vectors by inner product, computed tile by tile.

Queries are taken in groups of bounded size. Each group is broadcast and meets
every vector where that vector lies: a task multiplies tiles of queries and
vectors, keeps the best few of each tile and merges them into its own short list.
Lists of tasks are then merged in two steps per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Queries in one broadcast group: 32 MB at 64 dimensions.
QUERY_GROUP = 65_536
QUERY_TILE = 512
# Lists of so many task groups meet in the last merge.
MERGE_GROUPS = 64


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``(id, v)`` with ``floor(scale * x)`` for each component.

    Leaves out vectors without an id, null or empty ones and those with a null or
    non-finite component.
    """
    bad = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
            .where(F.col("id").isNotNull() & (F.size("x") > 0) & ~bad)
            .select("id", F.transform("x", lambda x: F.floor(x * scale)).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def best_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each row: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < k]


def tile_best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple:
    """``(query place, id, score)`` of the best ``k`` vectors of a tile for each query.

    ``ids`` rise, so the place in the tile breaks ties and one number orders both.
    """
    scores = queries @ vectors.T
    ranked = scores * len(ids) - np.arange(len(ids))
    ranked[own[:, None] == ids] = -np.inf
    k = min(k, len(ids))
    at = np.argpartition(-ranked, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(queries)), k)
    at = at.ravel()
    real = np.isfinite(ranked[rows, at])
    return rows[real], ids[at[real]], scores[rows[real], at[real]].astype(np.int64)


def _search(group, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = group.value
        place, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            found = batch["id"].to_numpy()
            order = np.argsort(found, kind="stable")
            vectors = _matrix(batch["v"], queries.shape[1])[order]
            parts = [tile_best(queries[at:at + QUERY_TILE], vectors, found[order], own[at:at + QUERY_TILE], k)
                     for at in range(0, len(queries), QUERY_TILE)]
            place = np.concatenate([place, *(p[0] + i * QUERY_TILE for i, p in enumerate(parts))])
            ids = np.concatenate([ids, *(p[1] for p in parts)])
            scores = np.concatenate([scores, *(p[2] for p in parts)])
            best = best_of(place, scores, ids, k)
            place, ids, scores = place[best], ids[best], scores[best]
        if len(place):
            yield pa.RecordBatch.from_arrays([pa.array(own[place]), pa.array(ids), pa.array(scores)],
                                             names=["query_id", "vec_id", "score"])
    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own row left out.

    Both tables hold ``(id, v)`` of integer vectors of one length. Ties go to the smaller id;
    fewer candidates give fewer rows. Sums are exact while they stay below 2^53
    divided by the rows of a tile.
    """
    spark = vectors.sparkSession
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    lists = []
    for i in range(groups):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == i).toPandas().sort_values("id")
        if len(part):
            group = spark.sparkContext.broadcast((part["id"].to_numpy(), np.stack(part["v"]).astype(np.float64)))
            lists.append(vectors.mapInArrow(_search(group, k), "query_id long, vec_id long, score long"))
    if not lists:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = reduce(DataFrame.union, lists).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    order = [F.desc("score"), F.asc("vec_id")]
    for keys in (["query_id", "part"], ["query_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Ten best matches among all ``embeddings`` for every hundredth one."""
    vectors = integer_vectors(spark.read.parquet(f"{source}/embeddings.parquet"), "vec_id", "embedding")
    return exact_top_k(vectors, vectors.where("id % 100 = 0"), k=10)
