"""Planar point tests as Spark SQL expressions over E7 integers.

All coordinates are ``bigint`` 1e-7 degrees. An edge is a struct
``(x1, y1, x2, y2)``; a candidate fence carries its edges and a ``parity`` bit
(see ``operators.spatial``). The expressions are built as SQL text so they can be
used inside the higher-order functions ``filter``, ``exists`` and ``transform``,
which run in the JVM over the short per-cell candidate arrays.

Containment follows the even-odd rule with a ray running west from the point:

    cross    = (x2-x1)*(py-y1) - (y2-y1)*(px-x1)
    on_edge  = |cross| <= ON_EDGE_TOLERANCE and px, py inside the edge's box
    crosses  = (y1 >= py) != (y2 >= py) and (y2 > y1) == (cross < 0)
    contains = any edge has on_edge, or the number of crossing edges is odd

The border counts as inside, horizontal edges never cross, and a vertex on the
ray counts only for the edge whose upper end it is, so ring direction and the
starting vertex do not matter. The tolerance is on the cross product: 1e-9
square degrees, which is 100000 in E7 squared units.

While the point lies inside the fence's box (or the grid cell next to it) each
product is bounded by the box area, at most 3.6e9 * 1.8e9 = 6.48e18, and fits a
``bigint``; the index only pairs points with fences whose box touches their cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1e-9 square degrees in E7 squared units: the on-edge tolerance on |cross|.
ON_EDGE_TOLERANCE = 100000


def cross_sql(e: str, px: str, py: str) -> str:
    return f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"


def on_edge_sql(e: str, px: str, py: str) -> str:
    """The point lies on edge ``e`` within the tolerance (range checks first)."""
    return (f"({px} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2)"
            f" AND {py} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2)"
            f" AND abs({cross_sql(e, px, py)}) <= {ON_EDGE_TOLERANCE})")


def crosses_sql(e: str, px: str, py: str) -> str:
    """Edge ``e`` crosses the ray running west from the point."""
    return (f"((({e}.y1 >= {py}) <> ({e}.y2 >= {py}))"
            f" AND (({e}.y2 > {e}.y1) = ({cross_sql(e, px, py)} < 0)))")


def on_border_sql(c: str, px: str, py: str) -> str:
    """The point lies on some kept edge of candidate ``c``."""
    return f"exists({c}.edges, e -> {on_edge_sql('e', px, py)})"


def contains_sql(c: str, px: str, py: str) -> str:
    """Candidate ``c`` (edges plus parity of edges folded away) contains the point."""
    return (f"({on_border_sql(c, px, py)}"
            f" OR (({c}.parity + size(filter({c}.edges, e -> {crosses_sql('e', px, py)}))) % 2 = 1))")


def circle_d2_sql(c: str, px: str, py: str) -> str:
    """Squared distance, in doubled E7 units, from the point to the box centre.

    ``c.sx`` is xmin + xmax and ``c.sy`` is ymin + ymax, so the centre in doubled
    units is an integer and the differences are exact before squaring as doubles.
    """
    return (f"(CAST(2 * {px} - {c}.sx AS DOUBLE) * CAST(2 * {px} - {c}.sx AS DOUBLE)"
            f" + CAST(2 * {py} - {c}.sy AS DOUBLE) * CAST(2 * {py} - {c}.sy AS DOUBLE))")


def circle_score_sql(c: str, px: str, py: str) -> str:
    """0 inside the bounding circle (rim included), else the squared distance."""
    d2 = circle_d2_sql(c, px, py)
    return f"(CASE WHEN {d2} <= {c}.r2 THEN CAST(0 AS DOUBLE) ELSE {d2} END)"


def box_diagonal2(xmin: str, xmax: str, ymin: str, ymax: str) -> Column:
    """Squared diagonal of a box: the squared radius of its bounding circle in doubled E7 units."""
    return (F.pow((F.col(xmax) - F.col(xmin)).cast("double"), 2)
            + F.pow((F.col(ymax) - F.col(ymin)).cast("double"), 2))


def edge_fields() -> list[Column]:
    """An edge as ``edge_distance_sql`` takes it: its start, its way, and that way by its squared length."""
    dx, dy = [(F.col(f"{c}2") - F.col(f"{c}1")).cast("double") for c in "xy"]
    length2 = F.greatest(dx * dx + dy * dy, F.lit(1.0))
    return [F.col("x1").cast("double").alias("x"), F.col("y1").cast("double").alias("y"), dx.alias("dx"), dy.alias("dy"),
            (dx / length2).alias("ux"), (dy / length2).alias("uy")]


def edge_distance_sql(e: str, px: str, py: str) -> str:
    """Distance in E7 units from the point to the nearest place on edge ``e``.

    All terms are doubles, since products with a far point would overflow a ``bigint``.
    """
    share = f"least(1D, greatest(0D, {e}.ux * ({px} - {e}.x) + {e}.uy * ({py} - {e}.y)))"
    return f"hypot({px} - {e}.x - {share} * {e}.dx, {py} - {e}.y - {share} * {e}.dy)"
