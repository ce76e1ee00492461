"""Fence preparation: vertex rows to one fence row per area.

A fence set arrives as one row per polygon vertex: an area key, a longitude, a
latitude and a ``sort_id`` giving the vertex order. ``fence_table`` gathers each
key's vertices into an ordered ring and computes its bounding box and bounding
circle in the same aggregate, so the vertices are read once. All output
coordinates are E7 ``bigint``s.

The fence tables are small and fixed in size; every aggregate here groups by
area key, and no area holds more than its own vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.coords import COORD_DECIMAL, coordinate_e7, float_e7

# Valid vertex ranges in E7: longitude within +-180 and latitude within +-90.
MAX_X_E7 = 1_800_000_000
MAX_Y_E7 = 900_000_000


def _checked(value: Column, key: Column, what: str, bound: int) -> Column:
    """``value`` unchanged, failing the job with the fence key when it is unusable."""
    message = F.concat(F.lit("fence "), key.cast("string"),
                       F.lit(f" has a vertex with an invalid {what}"))
    return (F.when(value.isNull() | (F.abs(value) > F.lit(bound)), F.raise_error(message))
             .otherwise(value))


def vertices(df: DataFrame, key: str, lng: str, lat: str, order: str = "sort_id",
             float_input: bool | None = None) -> DataFrame:
    """Normalise vertex rows to ``(key, sort_id, x, y)`` in E7.

    Float columns are read at their shortest printed decimal; text is trimmed and
    rounded half-up to 7 places; other numeric types are cast exactly. A vertex
    that is not a number, or lies outside +-180 / +-90, fails the job with a
    message naming its fence.
    """
    types = dict(df.dtypes)
    k = F.col(key)

    def to_e7(name: str) -> Column:
        kind = types[name]
        if float_input or (float_input is None and kind in ("float", "double")):
            return float_e7(name)
        if kind == "string":
            return coordinate_e7(name)
        return (F.col(name).try_cast(COORD_DECIMAL) * F.lit(10_000_000)).cast("bigint")

    return df.select(
        k.alias("key"),
        F.col(order).cast("int").alias("sort_id"),
        _checked(to_e7(lng), k, "longitude", MAX_X_E7).alias("x"),
        _checked(to_e7(lat), k, "latitude", MAX_Y_E7).alias("y"),
    )


def fence_table(verts: DataFrame) -> DataFrame:
    """One row per key: ordered ring, vertex count, box and bounding circle.

    ``ring`` is ``array<struct<x, y>>`` ordered by ``(sort_id, x, y)``, repeated
    vertices kept and not closed. ``center_*`` are the box midpoints and
    ``radius`` is half the box diagonal, all in E7 as doubles.
    """
    agg = verts.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("sort_id", "x", "y"))).alias("_sorted"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"),
    )
    ring = F.transform("_sorted", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    return agg.select(
        "key",
        F.size("_sorted").alias("vertex_count"),
        ring.alias("ring"),
        "xmin", "xmax", "ymin", "ymax",
        ((F.col("xmin") + F.col("xmax")) / 2.0).alias("center_x"),
        ((F.col("ymin") + F.col("ymax")) / 2.0).alias("center_y"),
        (F.sqrt(F.pow((F.col("xmax") - F.col("xmin")).cast("double"), 2)
                + F.pow((F.col("ymax") - F.col("ymin")).cast("double"), 2)) / 2.0).alias("radius"),
    )


def edges_column(ring: str = "ring") -> Column:
    """The ring's edges as ``array<struct<x1, y1, x2, y2>>``, closed last to first."""
    return F.expr(
        f"transform(sequence(0, size({ring}) - 1), i -> named_struct("
        f"'x1', {ring}[i].x, 'y1', {ring}[i].y, "
        f"'x2', {ring}[(i + 1) % size({ring})].x, 'y2', {ring}[(i + 1) % size({ring})].y))"
    )


def fence_edges(fences: DataFrame) -> DataFrame:
    """One row per fence and edge: ``key, edge_no`` (1-based) and the edge's ends.

    A ring of n vertices gives n edges: one vertex gives a single edge to itself,
    two vertices give two opposite edges, and a repeated closing vertex gives a
    zero-length edge.
    """
    return (fences.select("key", F.posexplode(edges_column("ring")).alias("pos", "e"))
                  .select("key", (F.col("pos") + 1).cast("int").alias("edge_no"),
                          "e.x1", "e.y1", "e.x2", "e.y2"))


def fences_from_text(df: DataFrame, key: str, text: str) -> DataFrame:
    """Polygon text ``'x,y;x,y;...'`` to vertex rows ``(key, sort_id, lng, lat)``.

    Items are split on ``;`` and empty items skipped, so a trailing ``;`` is
    harmless; ``sort_id`` is the 1-based position among the remaining items. Each
    item is split on ``,``; a third ordinate is ignored and the two numbers are
    trimmed and rounded half-up to 7 places as ``decimal(10,7)``.
    """
    items = F.filter(F.split(F.col(text), ";"), lambda s: F.trim(s) != F.lit(""))
    exploded = df.select(F.col(key), F.posexplode(items).alias("pos", "item"))
    parts = F.split("item", ",")
    return exploded.select(
        F.col(key),
        (F.col("pos") + 1).cast("int").alias("sort_id"),
        F.get(parts, 0).try_cast(COORD_DECIMAL).alias("lng"),
        F.get(parts, 1).try_cast(COORD_DECIMAL).alias("lat"),
    )


def plate_fences(plate_coordinates: DataFrame) -> DataFrame:
    """Fence rows for ``base_plate_coordinates`` (float vertices), keyed by ``plate_id``."""
    return fence_table(vertices(plate_coordinates, "plate_id", "lng", "lat"))


def cycle_fences(cycle_coordinates: DataFrame) -> DataFrame:
    """Fence rows for ``base_consume_cycle_coordinates`` (text vertices), keyed by ``name``."""
    return fence_table(vertices(cycle_coordinates, "name", "lng", "lat"))
