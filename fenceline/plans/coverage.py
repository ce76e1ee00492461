"""Where plate fences leave gaps, and what happens when fences are redrawn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import nearest, spatial
from fenceline.operators.components import components
from fenceline.operators.fences import plate_fences as build_plate_fences
from fenceline.operators.overlap import overlapping_circles
from fenceline.plans import reference_sql as R
from fenceline.plans.common import cycle_fences, lower_mac, plate_fences
from fenceline.session import checkpoint_root
from fenceline.sources.tables import load

# Side of the cells in which gaps are reported: 0.01 degrees.
GAP_CELL_E7 = 100_000
# Tables whose positions follow the plates, with their coordinates.
LOCATED_TABLES = {"st_visitor_map": ("longitude", "latitude"),
                  "td_home_geospatial_new": ("home_longitude", "home_latitude"),
                  "bl_project_info": ("lng", "lat")}


def _uncovered(spark: SparkSession, source: str, fences: DataFrame, cols: list[str]) -> DataFrame:
    """Visits with a valid point (``_px``, ``_py``) that lies in no plate."""
    visits = load(spark, source, "st_visitor_map").select(*cols)
    located = spatial.locate_area(with_point(visits, "longitude", "latitude", "_px", "_py"), fences,
                                  "_px", "_py", out="_plate", sentinel=0)
    return located.where(F.col("_px").isNotNull() & (F.col("_plate") == 0)).drop("_plate")


def plate_nearest_gap(spark: SparkSession, source: str) -> DataFrame:
    """Each visit outside every plate with the plate whose border is nearest and the distance to it.

    One row per such visit, repeats kept. Distances are planar, in degrees, to the
    nearest place on an edge, however far away; borders within 1e-9 degrees tie and
    the smallest plate wins. Only visits in gaps enter the border search.
    """
    fences = plate_fences(spark, source)
    cols = ["user_mac", "longitude", "latitude", "case_id", "create_time"]
    found = nearest.nearest_border(_uncovered(spark, source, fences, cols), fences, "_px", "_py", out="_nearest")
    return found.select(*cols, F.col("_nearest").cast("int").alias("nearest_plate_id"), "distance")


PLATE_NEAREST_GAP_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                         + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """,
gap AS (SELECT rid, px, py FROM loc WHERE px IS NOT NULL AND plate = 0),
edge AS (SELECT key, x1, y1, x2, y2, CAST(x2 - x1 AS DOUBLE) AS dx, CAST(y2 - y1 AS DOUBLE) AS dy FROM plate_e),
far AS (
  SELECT rid, key, min(CASE
    WHEN dx * (px - x1) + dy * (py - y1) > 0 AND dx * (px - x1) + dy * (py - y1) < dx * dx + dy * dy
    THEN abs(dx * (py - y1) - dy * (px - x1)) / sqrt(dx * dx + dy * dy)
    ELSE least(sqrt(CAST(px - x1 AS DOUBLE) ** 2 + CAST(py - y1 AS DOUBLE) ** 2),
               sqrt(CAST(px - x2 AS DOUBLE) ** 2 + CAST(py - y2 AS DOUBLE) ** 2)) END) AS d
  FROM gap, edge GROUP BY rid, key),
least AS (SELECT rid, min(d) AS d FROM far GROUP BY rid),
best AS (SELECT l.rid, l.d, min(f.key) AS key FROM least l JOIN far f ON f.rid = l.rid AND f.d <= l.d + 0.01 GROUP BY 1, 2)
SELECT user_mac, longitude, latitude, case_id, create_time, CAST(key AS INTEGER) AS nearest_plate_id, d / 1e7 AS distance
FROM loc JOIN best ON loc.rid = best.rid""")


def fence_gap_regions(spark: SparkSession, source: str) -> DataFrame:
    """Connected regions of 0.01 degree cells that hold visits outside every plate.

    Cells are neighbours when they share a side. A region is named by its first cell in
    the order of ``cell_x``, then ``cell_y``; its visits count repeats and its visitors
    are distinct devices over the whole region. Visits are located once and summed by
    cell and device before regions are sought.
    """
    checkpoint_root(spark)
    # One number a cell, in the order of cell_x, then cell_y.
    column, middle = 1 << 32, 1 << 31
    cell = (spatial.floor_div(F.col("_px"), GAP_CELL_E7) * column + spatial.floor_div(F.col("_py"), GAP_CELL_E7) + middle)
    held = (_uncovered(spark, source, plate_fences(spark, source), ["user_mac", "longitude", "latitude"])
            .groupBy(cell.alias("cell"), lower_mac("user_mac").alias("mac")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    cells = held.select("cell").distinct()
    beside = cells.select("cell", F.explode(F.array(F.col("cell") + 1, F.col("cell") + column)).alias("other"))
    regions = components(beside.join(cells.withColumnRenamed("cell", "other"), "other"), "cell", "other")
    placed = held.join(regions.toDF("cell", "region"), "cell", "left").withColumn("region", F.coalesce("region", "cell"))

    def x_of(name: str) -> Column:
        return F.shiftright(name, 32).cast("int")

    def y_of(name: str) -> Column:
        return (F.col(name).bitwiseAND(column - 1) - middle).cast("int")

    return placed.groupBy("region").agg(
        F.countDistinct("cell").alias("cells"), F.min(x_of("cell")).alias("min_cell_x"), F.max(x_of("cell")).alias("max_cell_x"),
        F.min(y_of("cell")).alias("min_cell_y"), F.max(y_of("cell")).alias("max_cell_y"),
        F.sum("n").alias("visits"), F.countDistinct("mac").alias("visitors")).select(
        x_of("region").alias("region_x"), y_of("region").alias("region_y"), "cells", "min_cell_x", "max_cell_x",
        "min_cell_y", "max_cell_y", "visits", "visitors")


FENCE_GAP_REGIONS_SQL = ("WITH RECURSIVE " + R.PLATE_FENCE_CTES + ","
                         + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """,
gap AS (SELECT lower(user_mac) AS mac, CAST(floor(px / 100000) AS INTEGER) AS x, CAST(floor(py / 100000) AS INTEGER) AS y
        FROM loc WHERE px IS NOT NULL AND plate = 0),
cell AS (SELECT DISTINCT x, y FROM gap),
reach AS (SELECT x, y, x AS rx, y AS ry FROM cell
          UNION SELECT c.x, c.y, r.rx, r.ry FROM reach r JOIN cell c ON abs(c.x - r.x) + abs(c.y - r.y) = 1),
region AS (SELECT x, y, min((rx, ry)) AS r FROM reach GROUP BY x, y)
SELECT r[1] AS region_x, r[2] AS region_y, count(DISTINCT (x, y)) AS cells, min(x) AS min_cell_x, max(x) AS max_cell_x,
       min(y) AS min_cell_y, max(y) AS max_cell_y, count(*) AS visits, count(DISTINCT mac) AS visitors
FROM gap JOIN region USING (x, y) GROUP BY r""")


def fence_revision_impact(spark: SparkSession, source: str, revised: DataFrame) -> DataFrame:
    """Rows of each located table that redrawn plate fences would move to another plate.

    ``revised`` holds vertices like ``base_plate_coordinates``. Only fences that differ
    between the two sets can move a point, and only where one drawing holds it and the
    other doesn't. So points are first tested against both drawings of the changed
    fences; those far from all of these meet no edge at all. The few that a change
    touches are then located in both whole sets. Equal sets give an empty result.
    """
    old, new = plate_fences(spark, source), build_plate_fences(revised)
    changed = (old.select("key", "ring").join(new.select("key", F.col("ring").alias("redrawn")), "key", "full")
               .where(~F.col("ring").eqNullSafe(F.col("redrawn"))).select("key"))
    drawings = reduce(DataFrame.union, [
        fences.join(changed, "key", "left_semi").withColumn("key", F.struct(F.col("key").alias("plate"), F.lit(i).alias("drawing")))
        for i, fences in enumerate((old, new))])
    points = reduce(DataFrame.union, [
        with_point(load(spark, source, table).select(*cols), *cols).select(F.lit(table).alias("table_name"), "px", "py")
        for table, cols in LOCATED_TABLES.items()])
    tested = spatial.with_containing(points, drawings, out="_hits")
    before, after = [F.expr(f"transform(filter(_hits, h -> h.key.drawing = {i}), h -> h.key.plate)") for i in (0, 1)]
    touched = tested.where(before != after).select("table_name", "px", "py")
    for fences, out in ((old, "old_plate_id"), (new, "new_plate_id")):
        touched = spatial.locate_area(touched, fences, out=out, sentinel=0).withColumn(out, F.col(out).cast("int"))
    return (touched.where("old_plate_id <> new_plate_id").groupBy("table_name", "old_plate_id", "new_plate_id")
            .agg(F.count(F.lit(1)).alias("moved_rows")))


def cycle_overlap_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of consume cycles whose bounding circles meet, with the depth of the overlap in degrees."""
    return overlapping_circles(cycle_fences(spark, source)).select(
        F.col("key_a").alias("name_a"), F.col("key_b").alias("name_b"),
        F.col("distance").alias("center_distance"), F.col("depth").alias("overlap_depth"))


CYCLE_OVERLAP_PAIRS_SQL = "WITH " + R.CYCLE_FENCE_CTES + """,
pair AS (SELECT a.key AS name_a, b.key AS name_b, sqrt(a.r2) + sqrt(b.r2) AS reach,
                sqrt(CAST(a.sx - b.sx AS DOUBLE) ** 2 + CAST(a.sy - b.sy AS DOUBLE) ** 2) AS d
         FROM cycle_box a JOIN cycle_box b ON a.key < b.key)
SELECT name_a, name_b, d / 2e7 AS center_distance, (reach - d) / 2e7 AS overlap_depth FROM pair WHERE d <= reach"""
