"""Spatial joins of points against fences through a grid-cell index.

Spark has no theta join strategy beyond a nested loop, so each lookup is turned
into an equi-join on a grid cell. The fence side (fixed in size) is exploded over
the cells its box or circle touches and gathered into one row per cell holding a
short candidate array sorted by key. Points compute their own cell and left-join
that index; the answer is picked in a projection over the candidate array. Each
point has exactly one cell, so points are never duplicated, de-duplicated or
shuffled when the index is broadcast, and repeated input rows survive unchanged.

One small aggregate over the fences finds the grids they need and an upper bound of
the index's size. Below ``broadcast_limit`` bytes the index is broadcast; a larger one
falls back to a shuffle join on the cell key, where AQE's skew handling splits hot
cells. The index itself is part of the lookup's plan and built once, when it runs.

Containment index. For a cell C and a fence, only edges that can matter to a
point inside C are kept: an edge whose y-range misses C's band, or which lies
wholly east of C, can neither cross the westward ray nor hold the point. An edge
wholly west of C whose y-range spans the whole band crosses the ray of every point
in C, so it is folded into a per-cell ``parity`` bit instead of being tested. A
cell deep inside a polygon therefore carries no edges at all.

Cell size follows the fence: a fence wider than ``WIDE`` cells goes to a grid with
``COARSER`` times larger cells, and so on. Its share of the index then grows with its
edges, not with its area. A point joins one cell of each grid in use; ordinary fences
use one grid, and five cover all valid coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions import geometry as G
from fenceline.operators.fences import edges_column

# Grid cell side in E7 units: 0.01 degrees, near the width of a small plate.
DEFAULT_CELL_E7 = 100_000
# Largest index, in estimated bytes, that is broadcast to every task.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Most cells that a fence may span on a side, and how much larger the cells of the next grid are.
WIDE = 32
COARSER = 16

_CX, _CY, _CANDS = "_cell_x", "_cell_y", "_cands"


def floor_div(value: Column, step: int) -> Column:
    """Exact floor division of a ``bigint`` by a positive step."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("bigint")


def broadcast_if_small(index: DataFrame, size: int, limit: int | None = None) -> DataFrame:
    """``index`` with a broadcast hint if its ``size`` in bytes is within ``limit``."""
    small = size <= (DEFAULT_BROADCAST_LIMIT if limit is None else limit)
    return F.broadcast(index) if small else index


def _cells_between(lo: Column, hi: Column, step: int) -> Column:
    return F.sequence(floor_div(lo, step), floor_div(hi, step))


# ---------------------------------------------------------------- containment

def containment_index(fences: DataFrame, cell: int = DEFAULT_CELL_E7) -> DataFrame:
    """Per grid cell, the fences whose box touches it, with clipped edges.

    Output: ``_cell_x, _cell_y, _cands array<struct<key, parity, edges>>`` sorted
    by key in the key's own type.
    """
    f = fences.select("key", "xmin", "xmax", "ymin", "ymax", edges_column("ring").alias("edges"))
    f = (f.withColumn(_CX, F.explode(_cells_between(F.col("xmin"), F.col("xmax"), cell)))
          .withColumn(_CY, F.explode(_cells_between(F.col("ymin"), F.col("ymax"), cell))))
    lo_x = F.col(_CX) * cell
    hi_x = lo_x + (cell - 1)
    lo_y = F.col(_CY) * cell
    hi_y = lo_y + (cell - 1)
    f = f.withColumn("_lo_x", lo_x).withColumn("_hi_x", hi_x) \
         .withColumn("_lo_y", lo_y).withColumn("_hi_y", hi_y)
    folded = ("(greatest(e.x1, e.x2) < _lo_x AND least(e.y1, e.y2) < _lo_y"
              " AND greatest(e.y1, e.y2) >= _hi_y)")
    near = ("(greatest(e.y1, e.y2) >= _lo_y AND least(e.y1, e.y2) <= _hi_y"
            " AND least(e.x1, e.x2) <= _hi_x)")
    f = f.select(
        _CX, _CY, "key",
        F.expr(f"size(filter(edges, e -> {folded})) % 2").cast("int").alias("parity"),
        F.expr(f"filter(edges, e -> {near} AND NOT {folded})").alias("edges"),
    )
    return (f.groupBy(_CX, _CY)
             .agg(F.array_sort(F.collect_list(F.struct("key", "parity", "edges"))).alias(_CANDS)))


def _with_cell(points: DataFrame, px: str, py: str, cell: int) -> DataFrame:
    return (points.withColumn(_CX, floor_div(F.col(px), cell))
                  .withColumn(_CY, floor_div(F.col(py), cell)))


def suitable_cell(cell: int) -> Column:
    """The cell size that suits a fence: ``cell``, or larger for one that spans very many such cells."""
    # The diagonal is the width of the bounding circle and no less than a side of the box.
    width = F.hypot(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    grid = F.greatest(F.ceil(F.log(float(COARSER), F.greatest(width, F.lit(1)) / (cell * WIDE))), F.lit(0))
    return (F.pow(F.lit(COARSER), grid) * cell).cast("bigint")


def grids(fences: DataFrame, cell: int, items: str = "1") -> list[tuple[int, DataFrame, int]]:
    """The cell sizes that ``fences`` call for, each with its fences and the most bytes their index takes.

    ``items`` is SQL for how much a fence puts into a cell at most.
    """
    sized = fences.withColumn("_step", suitable_cell(cell))
    cells = F.pow(F.hypot(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")) / F.col("_step") + 2, 2)
    used = (sized.groupBy("_step").agg(F.ceil(F.sum(cells * (96 + 48 * F.expr(items)))).alias("size"))
            .orderBy("_step").collect())
    if len(used) < 2:
        return [(r["_step"], fences, r["size"]) for r in used] or [(cell, fences, 0)]
    return [(r["_step"], sized.where(F.col("_step") == r["_step"]).drop("_step"), r["size"]) for r in used]


def _join_cells(points: DataFrame, fences: DataFrame, index_of, px: str, py: str, cell: int,
                broadcast_limit: int | None, items: str = "1") -> DataFrame:
    """Add the candidates of each point from all grids in use, sorted by key.

    ``index_of(fences, cell)`` builds the index of one grid.
    """
    found = []
    for i, (step, own, size) in enumerate(grids(fences, cell, items)):
        index = broadcast_if_small(index_of(own, step), size, broadcast_limit)
        points = (_with_cell(points, px, py, step).join(index, [_CX, _CY], "left").drop(_CX, _CY)
                  .withColumnRenamed(_CANDS, f"{_CANDS}{i}"))
        found.append(f"{_CANDS}{i}")
    if len(found) == 1:
        return points.withColumnRenamed(found[0], _CANDS)
    some = [F.coalesce(F.col(c), F.array().cast(points.schema[c].dataType)) for c in found]
    return points.withColumn(_CANDS, F.array_sort(F.concat(*some))).drop(*found)


def with_containing(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py",
                    cell: int = DEFAULT_CELL_E7, broadcast_limit: int | None = None,
                    out: str = "_hits") -> DataFrame:
    """Add ``out``: array of ``struct(key, on_boundary)`` for every fence holding the point.

    The array is ordered by key; it is empty for a point in no fence and null for
    an invalid point (null ``px`` or ``py``).
    """
    joined = _join_cells(points, fences, containment_index, px, py, cell, broadcast_limit,
                         "size(ring) + 1")
    # The border test is evaluated once per candidate and reused for containment.
    odd = f"(c.parity + size(filter(c.edges, e -> {G.crosses_sql('e', px, py)}))) % 2 = 1"
    tagged = (f"transform({_CANDS}, c -> named_struct('key', c.key,"
              f" 'on_boundary', {G.on_border_sql('c', px, py)}, 'odd', {odd}))")
    hits = F.expr(f"transform(filter({tagged}, h -> h.on_boundary OR h.odd),"
                  f" h -> named_struct('key', h.key, 'on_boundary', h.on_boundary))")
    hits = F.when(F.col(px).isNotNull() & F.col(py).isNotNull(),
                  F.coalesce(hits, F.array().cast(_hits_type(fences))))
    return joined.withColumn(out, hits).drop(_CANDS)


def _hits_type(fences: DataFrame) -> str:
    key_type = dict(fences.dtypes)["key"]
    return f"array<struct<key:{key_type},on_boundary:boolean>>"


def locate_area(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py",
                out: str = "area", sentinel=0, cell: int = DEFAULT_CELL_E7,
                broadcast_limit: int | None = None) -> DataFrame:
    """Tag each row with the smallest key of a fence containing its point, else ``sentinel``.

    One row out per row in, repeats kept; invalid points get the sentinel.
    """
    joined = _join_cells(points, fences, containment_index, px, py, cell, broadcast_limit,
                         "size(ring) + 1")
    first = F.expr(f"get(filter({_CANDS}, c -> {G.contains_sql('c', px, py)}), 0).key")
    return joined.withColumn(out, F.coalesce(first, F.lit(sentinel))).drop(_CANDS)


def polygon_join(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py",
                 key_out: str = "key", boundary_out: str = "on_boundary",
                 cell: int = DEFAULT_CELL_E7, broadcast_limit: int | None = None) -> DataFrame:
    """Every (point row, containing fence) pair with an on-border flag.

    A point in overlapping fences gives one row per fence; a point in none, or an
    invalid point, gives no row.
    """
    tagged = with_containing(points, fences, px, py, cell, broadcast_limit, "_hits")
    return (tagged.withColumn("_hit", F.explode("_hits"))
                  .withColumn(key_out, F.col("_hit.key"))
                  .withColumn(boundary_out, F.col("_hit.on_boundary"))
                  .drop("_hits", "_hit"))


# ---------------------------------------------------------------- circles

def circle_fields(fences: DataFrame) -> DataFrame:
    """Key with centre (doubled E7 integers ``sx``, ``sy``) and squared doubled radius."""
    return fences.select(
        "key",
        (F.col("xmin") + F.col("xmax")).alias("sx"),
        (F.col("ymin") + F.col("ymax")).alias("sy"),
        G.box_diagonal2("xmin", "xmax", "ymin", "ymax").alias("r2"),
    )


def _circle_cells(c: DataFrame, cell: int) -> DataFrame:
    """Explode circles over the cells their bounding square touches (one E7 unit of slack)."""
    half = F.sqrt("r2") / 2.0
    lo_x = F.floor(F.col("sx") / 2.0 - half - 1).cast("bigint")
    hi_x = F.ceil(F.col("sx") / 2.0 + half + 1).cast("bigint")
    lo_y = F.floor(F.col("sy") / 2.0 - half - 1).cast("bigint")
    hi_y = F.ceil(F.col("sy") / 2.0 + half + 1).cast("bigint")
    return (c.withColumn(_CX, F.explode(_cells_between(lo_x, hi_x, cell)))
             .withColumn(_CY, F.explode(_cells_between(lo_y, hi_y, cell))))


def circle_index(fences: DataFrame, cell: int = DEFAULT_CELL_E7) -> DataFrame:
    """Per cell, the circles that may hold a point of the cell, sorted by key."""
    c = _circle_cells(circle_fields(fences), cell)
    return c.groupBy(_CX, _CY).agg(
        F.array_sort(F.collect_list(F.struct("key", "sx", "sy", "r2"))).alias(_CANDS))


def with_circles(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py",
                 cell: int = DEFAULT_CELL_E7, broadcast_limit: int | None = None,
                 out: str = "_circles") -> DataFrame:
    """Add ``out``: array of ``struct(key, d2)`` for circles holding the point, by key.

    ``d2`` is the squared distance to the centre in doubled E7 units. Empty when no
    circle holds the point, null when the point is invalid.
    """
    joined = _join_cells(points, fences, circle_index, px, py, cell, broadcast_limit)
    scored = f"transform({_CANDS}, c -> named_struct('key', c.key, 'd2', {G.circle_d2_sql('c', px, py)}, 'r2', c.r2))"
    held = F.expr(f"transform(filter({scored}, s -> s.d2 <= s.r2), s -> named_struct('key', s.key, 'd2', s.d2))")
    key_type = dict(fences.dtypes)["key"]
    held = F.when(F.col(px).isNotNull() & F.col(py).isNotNull(),
                  F.coalesce(held, F.array().cast(f"array<struct<key:{key_type},d2:double>>")))
    return joined.withColumn(out, held).drop(_CANDS)


def circle_join(points: DataFrame, fences: DataFrame, px: str = "px", py: str = "py",
                key_out: str = "key", distance_out: str = "distance",
                cell: int = DEFAULT_CELL_E7, broadcast_limit: int | None = None) -> DataFrame:
    """Every (point row, circle holding it) pair, with the distance in degrees to the centre."""
    tagged = with_circles(points, fences, px, py, cell, broadcast_limit, "_circles")
    return (tagged.withColumn("_c", F.explode("_circles"))
                  .withColumn(key_out, F.col("_c.key"))
                  .withColumn(distance_out, distance_degrees(F.col("_c.d2")))
                  .drop("_circles", "_c"))


def distance_degrees(d2: Column) -> Column:
    """Planar distance in degrees from a squared distance in doubled E7 units."""
    return F.sqrt(d2) / F.lit(2.0e7)
