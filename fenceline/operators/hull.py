"""Widest distance within groups of points, through convex hulls.

The two points of a set farthest apart are both vertices of its convex hull.
Points here are distinct integer coordinates (1e-7 degree), and integer points
in convex position inside a box of side L number O(L^(2/3)): a hull has at most
a few million vertices even across the whole globe, whatever the number of
points. So a large group is cut into chunks of bounded size by a hash of the
point, each chunk is reduced to its hull vertices in one task, and the chunk
hulls of a group are merged into the group's hull, whose vertex pairs give the
exact widest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points per chunk when a large group is reduced to hull vertices.
CHUNK_POINTS = 50_000


def hull_vertices(xs: list[int], ys: list[int]) -> tuple[list[int], list[int]]:
    """Vertices of the convex hull (monotone chain, exact integer arithmetic)."""
    pts = sorted(set(zip(xs, ys)))
    if len(pts) <= 2:
        return [p[0] for p in pts], [p[1] for p in pts]

    def half(points):
        chain = []
        for p in points:
            while len(chain) >= 2:
                (ox, oy), (ax, ay) = chain[-2], chain[-1]
                if (ax - ox) * (p[1] - oy) - (ay - oy) * (p[0] - ox) > 0:
                    break
                chain.pop()
            chain.append(p)
        return chain

    ring = half(pts)[:-1] + half(pts[::-1])[:-1]
    return [p[0] for p in ring], [p[1] for p in ring]


def _chunk_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    xs, ys = hull_vertices([int(v) for v in pdf["x"]], [int(v) for v in pdf["y"]])
    return pd.DataFrame({"key": pdf["key"].iloc[0], "x": xs, "y": ys})


def _widest(pdf: pd.DataFrame) -> pd.DataFrame:
    xs, ys = hull_vertices([int(v) for v in pdf["x"]], [int(v) for v in pdf["y"]])
    x = np.asarray(xs, dtype=np.int64)
    y = np.asarray(ys, dtype=np.int64)
    best = 0.0
    for i in range(len(x)):
        dx = (x[i] - x).astype(np.float64)
        dy = (y[i] - y).astype(np.float64)
        best = max(best, float(np.max(np.sqrt(dx * dx + dy * dy) / 1.0e7)))
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "spread": [best]})


def widest_distance(points: DataFrame, chunk_points: int = CHUNK_POINTS) -> DataFrame:
    """Per ``key``: the largest planar distance in degrees between two of its points.

    ``points`` holds distinct ``(key, x, y)`` in 1e-7 degrees; keys with a single
    point get 0. Every key takes the chunked hull reduction, so no task holds more
    than about ``chunk_points`` raw points or one group's hull vertices.
    """
    counts = points.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    chunks = points.join(counts, "key").withColumn(
        "_chunk", F.pmod(F.xxhash64("x", "y"), F.ceil(F.col("_n") / F.lit(chunk_points)).cast("bigint")))
    kind = dict(points.dtypes)["key"]
    hulls = (chunks.select("key", "_chunk", "x", "y").groupBy("key", "_chunk")
             .applyInPandas(_chunk_hull, f"key {kind}, x bigint, y bigint"))
    return hulls.groupBy("key").applyInPandas(_widest, f"key {kind}, spread double")
