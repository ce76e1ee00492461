"""Nearest fences of points, by box centre or by border, without a search radius.

The index covers the fences and some room around them with one square. A cell keeps
the fences that may be nearest to some point in it: those no farther from the cell
than the least distance within which every point of the cell surely has a fence.
Cells with many such fences are split into 64, and so on down to a smallest size, so
most points meet a short list in a cell whose size suits the density of fences. Each
point looks for its cell once on every size in use, with broadcast joins, and is never
shuffled.

Outside the square the plane has eight regions, by side and corner. The straight way
from a point there to its nearest fence enters the square through a border cell of
its region, and the fence is nearest at that place as well. So the fences listed in
a region's border cells are enough for every point of the region, however far off.

The index is built and written once (``checkpoint``), then measured and used by any
number of lookups of the same job. The next job builds its own, from the fences as
they are by then.

Lengths inside the index are in doubled E7 units, in which box centres are integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fenceline.functions import geometry as G
from fenceline.operators.fences import fence_edges
from fenceline.operators.spatial import DEFAULT_CELL_E7, broadcast_if_small, floor_div
from fenceline.session import checkpoint_root

# A cell with more candidates than this is split.
FEW = 8
# Parts of a cell's side when it is split.
SPLIT = 8
# Doubled E7 units by which candidates may miss a bound: rounding, and ties of borders.
SLACK = 1.0
# Borders this much farther than the nearest, in E7 units, tie with it: 1e-9 degrees.
TIE = "0.01D"


@dataclass(frozen=True)
class NearestIndex:
    """Candidates by cell: ``tables`` maps a cell size to ``_at_x, _at_y, _near``; size 0 stands for the regions outside."""

    x0: int
    y0: int
    side: int
    tables: dict[int, DataFrame]

    def candidates(self, points: DataFrame, px: str, py: str, out: str) -> DataFrame:
        """Add ``out``, the array of fences that may be nearest; null for an invalid point."""
        found = []
        for i, (size, table) in enumerate(self.tables.items()):
            keys = [(F.floor((2 * F.col(p) - low) / self.side) if size == 0 else floor_div(2 * F.col(p) - low, size))
                    for p, low in ((px, self.x0), (py, self.y0))]
            if size == 0:
                keys = [F.signum(k).cast("bigint") for k in keys]
            points = (points.withColumn("_at_x", keys[0]).withColumn("_at_y", keys[1])
                      .join(table.withColumnRenamed("_near", f"_near{i}"), ["_at_x", "_at_y"], "left").drop("_at_x", "_at_y"))
            found.append(f"_near{i}")
        valid = F.col(px).isNotNull() & F.col(py).isNotNull()
        return points.withColumn(out, F.when(valid, F.coalesce(*found))).drop(*found)


class _Cell:
    """The cell of a row (columns ``_size``, ``_cx``, ``_cy``) as a box, with distances from it."""

    def __init__(self, x0: int, y0: int):
        size = F.col("_size")
        self.low = (F.col("_cx") * size + x0, F.col("_cy") * size + y0)
        self.high = (self.low[0] + size, self.low[1] + size)

    def gap(self, x1: Column, x2: Column, y1: Column, y2: Column) -> Column:
        """Distance from the cell to a box."""
        zero = F.lit(0)
        return F.hypot(F.greatest(zero, self.low[0] - x2, x1 - self.high[0]), F.greatest(zero, self.low[1] - y2, y1 - self.high[1]))

    def farthest(self, x: Column, y: Column) -> Column:
        """Distance from a place to the farthest corner of the cell."""
        return F.hypot(F.greatest(F.abs(x - self.low[0]), F.abs(self.high[0] - x)),
                       F.greatest(F.abs(y - self.low[1]), F.abs(self.high[1] - y)))


def _possible(rows: DataFrame, gap: Column, sure: Column, held: Column | None = None) -> DataFrame:
    """Rows of each cell that may be nearest somewhere in it.

    ``gap`` is the least distance of a row's fence from the cell, and within ``sure``
    of every point of the cell there is some of it. Rows within ``held`` stay as well.
    """
    cell = Window.partitionBy("_size", "_cx", "_cy")
    reach = F.greatest(F.col("_reach"), held) if held is not None else F.col("_reach")
    return (rows.withColumn("_gap", gap).withColumn("_reach", F.min(sure).over(cell))
            .where(F.col("_gap") <= reach * (1 + 1e-9) + SLACK).drop("_gap", "_reach"))


def _build(fences: DataFrame, cell: int, few: int, broadcast_limit: int | None, gap: Callable, sure: Callable,
           held: Column | None, listed: Callable) -> NearestIndex | None:
    """An index of ``fences``; null without any. ``listed`` turns rows of cells into candidates in ``_item``."""
    checkpoint_root(fences.sparkSession)
    fences = fences.select("key", "xmin", "xmax", "ymin", "ymax", "ring",
                           (F.col("xmin") + F.col("xmax")).alias("sx"), (F.col("ymin") + F.col("ymax")).alias("sy"),
                           F.hypot(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")).alias("radius"))
    ends = [f(F.col(c) + sign * F.col("radius")) for c in ("sx", "sy") for f, sign in ((F.min, -1), (F.max, 1))]
    x1, x2, y1, y2 = fences.agg(*ends).first()
    if x1 is None:
        return None
    room = 1.5 * max(x2 - x1, y2 - y1, 2 * cell)
    depth = max(1, int(math.log(room / (2 * cell), SPLIT)))
    smallest = math.ceil(room / SPLIT ** depth)
    side = smallest * SPLIT ** depth
    x0, y0 = (int(a + b - side) // 2 for a, b in ((x1, x2), (y1, y2)))

    box = _Cell(x0, y0)
    crowded = fences.drop("ring").withColumn("_cx", F.lit(0).cast("bigint")).withColumn("_cy", F.lit(0).cast("bigint"))
    settled = None
    for level in range(1, depth + 1):
        parts = (crowded.withColumn("_size", F.lit(side // SPLIT ** level).cast("bigint"))
                 .withColumn("_cx", F.explode(F.sequence(F.col("_cx") * SPLIT, F.col("_cx") * SPLIT + SPLIT - 1)))
                 .withColumn("_cy", F.explode(F.sequence(F.col("_cy") * SPLIT, F.col("_cy") * SPLIT + SPLIT - 1))))
        kept = _possible(parts, gap(box), sure(box), held).withColumn(
            "_n", F.count("key").over(Window.partitionBy("_size", "_cx", "_cy")))
        done = kept.where(F.col("_n") <= few) if level < depth else kept
        settled = done if settled is None else settled.union(done)
        crowded = kept.where(F.col("_n") > few).drop("_n", "_size")
    items = listed(settled, box).select("_size", F.col("_cx").alias("_at_x"), F.col("_cy").alias("_at_y"), "_item")

    last = F.lit(side) / F.col("_size") - 1
    sides = {-1: [F.col(c) == 0 for c in ("_at_x", "_at_y")], 1: [F.col(c) == last for c in ("_at_x", "_at_y")]}
    regions = [F.when(((sides[i][0] if i else F.lit(False)) | (sides[j][1] if j else F.lit(False))),
                      F.struct(F.lit(i).cast("bigint").alias("_at_x"), F.lit(j).cast("bigint").alias("_at_y")))
               for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
    outside = (items.withColumn("_region", F.explode(F.array_compact(F.array(*regions))))
               .select(F.lit(0).cast("bigint").alias("_size"), "_region.*", "_item").distinct())
    index = (items.union(outside).groupBy("_size", "_at_x", "_at_y").agg(F.collect_list("_item").alias("_near"))
             .checkpoint())
    sizes = index.groupBy("_size").agg(F.count("_near").alias("cells"), F.sum(F.size("_near")).alias("items")).collect()
    return NearestIndex(x0, y0, side, {
        r["_size"]: broadcast_if_small(index.where(F.col("_size") == r["_size"]).drop("_size"),
                                       96 * r["cells"] + 48 * r["items"], broadcast_limit)
        for r in sorted(sizes, key=lambda r: -r["items"])})


def centre_index(fences: DataFrame, cell: int = DEFAULT_CELL_E7, few: int = FEW,
                 broadcast_limit: int | None = None) -> NearestIndex | None:
    """Index for ``nearest_area``. Circles that touch a cell are listed there too, as they hold points of it."""
    sx, sy = F.col("sx"), F.col("sy")
    return _build(fences, cell, few, broadcast_limit, lambda box: box.gap(sx, sx, sy, sy), lambda box: box.farthest(sx, sy),
                  F.col("radius"), lambda rows, box: rows.withColumn("_item", F.struct(
                      "key", "sx", "sy", G.box_diagonal2("xmin", "xmax", "ymin", "ymax").alias("r2"))))


def border_index(fences: DataFrame, cell: int = 2 * DEFAULT_CELL_E7, few: int = 2 * FEW,
                 broadcast_limit: int | None = None) -> NearestIndex | None:
    """Index for ``nearest_border``: cells first find the fences, then those of their edges that may be nearest.

    An edge that neighbours share counts once, for the smallest key.
    """
    ends = F.array_sort(F.array(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")),
                                F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))))
    edges = (fence_edges(fences).groupBy(ends.alias("ends")).agg(F.min("key").alias("key"))
             .selectExpr("key", "ends[0].x AS x1", "ends[0].y AS y1", "ends[1].x AS x2", "ends[1].y AS y2"))

    def with_edges(rows: DataFrame, box: _Cell) -> DataFrame:
        a, b = [F.struct((2 * F.col(f"x{i}")).alias("x"), (2 * F.col(f"y{i}")).alias("y")) for i in (1, 2)]
        gap = box.gap(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"]), F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))
        sure = F.least(box.farthest(a["x"], a["y"]), box.farthest(b["x"], b["y"]))
        return _possible(rows.select("_size", "_cx", "_cy", "key").join(edges, "key"), gap, sure).withColumn(
            "_item", F.struct("key", *G.edge_fields()))

    # Every point has some of a fence's border within its distance to the centre and the radius.
    return _build(fences, cell, few, broadcast_limit,
                  lambda box: box.gap(*[2 * F.col(c) for c in ("xmin", "xmax", "ymin", "ymax")]),
                  lambda box: box.farthest(F.col("sx"), F.col("sy")) + F.col("radius"), None, with_edges)


def nearest_area(points: DataFrame, fences: DataFrame | None, px: str = "px", py: str = "py", out: str = "area",
                 sentinel="", score_out: str | None = None, d2_out: str | None = None, cell: int = DEFAULT_CELL_E7,
                 few: int = FEW, broadcast_limit: int | None = None, index: NearestIndex | None = None) -> DataFrame:
    """Tag each row with the fence whose circle holds the point, else the nearest centre.

    The answer is the key with the smallest ``(score, key)``, where score is 0 inside
    the bounding circle (rim included) and otherwise the squared distance to the box
    centre. There is no distance limit. Invalid points, or an empty fence set, give
    ``sentinel``. ``score_out`` and ``d2_out`` optionally keep the winner's score and
    squared distance (doubled E7 units). ``index`` is an index built before.
    """
    index = index or centre_index(fences, cell, few, broadcast_limit)
    if index is None:
        return points.withColumns({out: F.lit(sentinel)} | {c: F.lit(None).cast("double") for c in (score_out, d2_out) if c})
    best = F.expr(f"array_min(transform(_near, c -> named_struct('score', {G.circle_score_sql('c', px, py)},"
                  f" 'key', c.key, 'd2', {G.circle_d2_sql('c', px, py)})))")
    found = index.candidates(points, px, py, "_near").withColumn("_best", best)
    kept = {c: F.col(f"_best.{name}") for c, name in ((score_out, "score"), (d2_out, "d2")) if c}
    return found.withColumns({out: F.coalesce("_best.key", F.lit(sentinel))} | kept).drop("_near", "_best")


def nearest_border(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py", out: str = "area",
                   distance_out: str = "distance", index: NearestIndex | None = None) -> DataFrame:
    """Add the fence with the nearest border and the distance to it in degrees.

    The nearest place may lie anywhere on an edge. Borders that are at most 1e-9
    degrees farther tie, and the smallest key wins. There is no distance limit. Both
    are null for an invalid point or without fences.
    """
    index = index or border_index(fences)
    if index is None:
        return points.withColumns({out: F.lit(None).cast(dict(fences.dtypes)["key"]), distance_out: F.lit(None).cast("double")})
    measured = f"transform(_near, e -> named_struct('key', e.key, 'd', {G.edge_distance_sql('e', px, py)}))"
    # Every intermediate value is the argument of a function, so it is worked out once a row.
    best = f"""transform(transform(array({measured}), m -> named_struct('all', m, 'least', array_min(m.d))),
                         s -> named_struct('d', s.least, 'key', array_min(filter(s.all, e -> e.d <= s.least + {TIE}).key)))[0]"""
    found = index.candidates(points, px, py, "_near").withColumn("_best", F.expr(best))
    return found.withColumns({out: F.col("_best.key"), distance_out: F.col("_best.d") / 1e7}).drop("_near", "_best")
