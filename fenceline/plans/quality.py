"""Data quality: coordinate parsing, quarantine and fence defect reports.

These jobs show the dirt that changes lookup results: invalid or padded
coordinate text, degenerate rings, tied sort ids, names that collide once
trimmed, and plates missing from the dimension tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.coords import clean_coordinates as parse_coordinates
from fenceline.functions.coords import coordinate_e7, is_padded
from fenceline.operators import fences as fence_ops
from fenceline.plans import reference_sql as R
from fenceline.sources.sinks import sink_table_overwrite
from fenceline.sources.tables import load

VISIT_TABLE = "st_visitor_map"
CLEAN_TABLE = "st_visitor_map_clean"
QUARANTINE_TABLE = "st_visitor_map_quarantine"

# The tables whose points the jobs locate, with their longitude and latitude columns.
LOCATED_TABLES = (
    ("st_visitor_map", "longitude", "latitude"),
    ("td_home_geospatial_new", "home_longitude", "home_latitude"),
    ("td_work_geospatial_new", "work_longitude", "work_latitude"),
    ("td_geo_info_final", "work_longitude", "work_latitude"),
    ("bl_project_info", "lng", "lat"),
)


def clean_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Every visit's coordinate text as E7 integers with a validity flag; all rows kept."""
    visits = load(spark, source, VISIT_TABLE).select("longitude", "latitude")
    return parse_coordinates(visits, "longitude", "latitude")


CLEAN_COORDINATES_SQL = f"""
SELECT longitude, latitude, {R.e7_text('longitude')} AS lng_e7, {R.e7_text('latitude')} AS lat_e7,
       {R.e7_text('longitude')} IS NOT NULL AND {R.e7_text('latitude')} IS NOT NULL AS valid
FROM st_visitor_map"""


def visitor_coordinate_quarantine(spark: SparkSession, source: str, clean_table: str = CLEAN_TABLE,
                                  quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Split visits into a clean table and a quarantine table with the reason; return the quarantine.

    ``reason`` is 'longitude' or 'latitude' when only that half is invalid, else
    'both'. Together the two tables hold every input row as often as it occurs.
    """
    visits = load(spark, source, VISIT_TABLE)
    bad_lng = coordinate_e7("longitude").isNull()
    bad_lat = coordinate_e7("latitude").isNull()
    reason = (F.when(bad_lng & bad_lat, "both").when(bad_lng, "longitude")
               .when(bad_lat, "latitude"))
    flagged = visits.withColumn("reason", reason)
    sink_table_overwrite(flagged.where(F.col("reason").isNull()).drop("reason"), clean_table)
    return sink_table_overwrite(flagged.where(F.col("reason").isNotNull()), quarantine_table)


VISITOR_COORDINATE_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN lng_bad AND lat_bad THEN 'both' WHEN lng_bad THEN 'longitude' ELSE 'latitude' END AS reason
FROM (SELECT *, {R.e7_text('longitude')} IS NULL AS lng_bad, {R.e7_text('latitude')} IS NULL AS lat_bad
      FROM st_visitor_map) t
WHERE lng_bad OR lat_bad""".replace("SELECT *, CASE", "SELECT * EXCLUDE (lng_bad, lat_bad), CASE", 1)


def coordinate_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per located table: rows, rows with an invalid point, valid points with padded text."""
    frames = []
    for table, lng, lat in LOCATED_TABLES:
        df = load(spark, source, table).select(lng, lat)
        valid = coordinate_e7(lng).isNotNull() & coordinate_e7(lat).isNotNull()
        padded = valid & (is_padded(lng) | is_padded(lat))
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                             F.count(F.when(~valid, 1)).alias("invalid_points"),
                             F.count(F.when(padded, 1)).alias("padded_points"))
                        .select(F.lit(table).alias("table_name"), "row_count", "invalid_points",
                                "padded_points"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _valid_sql(c: str) -> str:
    return f"{R.e7_text(c)} IS NOT NULL"


def _padded_sql(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '^\\s|\\s$'), false)"


COORDINATE_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT ({_valid_sql(x)} AND {_valid_sql(y)})) AS invalid_points,
       count(*) FILTER (WHERE {_valid_sql(x)} AND {_valid_sql(y)}
                        AND ({_padded_sql(x)} OR {_padded_sql(y)})) AS padded_points
FROM {t}""" for t, x, y in LOCATED_TABLES)


def plate_fences(spark: SparkSession, source: str) -> DataFrame:
    """One fence row per plate: ordered ring, box and bounding circle in E7."""
    fences = fence_ops.plate_fences(load(spark, source, "base_plate_coordinates"))
    return fences.withColumnRenamed("key", "plate_id").select(
        F.col("plate_id").cast("int"), F.col("vertex_count").cast("int"), "ring",
        "xmin", "xmax", "ymin", "ymax", "center_x", "center_y", "radius")


def cycle_fences(spark: SparkSession, source: str) -> DataFrame:
    """One fence row per consume-cycle name: ordered ring, box and bounding circle in E7."""
    fences = fence_ops.cycle_fences(load(spark, source, "base_consume_cycle_coordinates"))
    return fences.withColumnRenamed("key", "name").select(
        "name", F.col("vertex_count").cast("int"), "ring",
        "xmin", "xmax", "ymin", "ymax", "center_x", "center_y", "radius")


def _fence_sql(table: str, key: str, e7) -> str:
    return f"""
WITH v AS (SELECT {key} AS key, sort_id, {e7('lng')} AS x, {e7('lat')} AS y FROM {table})
SELECT key AS {key}, CAST(count(*) AS INTEGER) AS vertex_count,
       list({{'x': x, 'y': y}} ORDER BY sort_id, x, y) AS ring,
       min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax,
       (min(x) + max(x)) / 2.0 AS center_x, (min(y) + max(y)) / 2.0 AS center_y,
       sqrt(CAST(max(x) - min(x) AS DOUBLE) * CAST(max(x) - min(x) AS DOUBLE)
            + CAST(max(y) - min(y) AS DOUBLE) * CAST(max(y) - min(y) AS DOUBLE)) / 2.0 AS radius
FROM v GROUP BY key"""


PLATE_FENCES_SQL = _fence_sql("base_plate_coordinates", "plate_id", R.e7_float)
CYCLE_FENCES_SQL = _fence_sql("base_consume_cycle_coordinates", "name", R.e7_text)


def plate_edges(spark: SparkSession, source: str) -> DataFrame:
    """Every edge of every plate ring, closing the ring from its last vertex to its first."""
    fences = fence_ops.plate_fences(load(spark, source, "base_plate_coordinates"))
    return fence_ops.fence_edges(fences).select(
        F.col("key").cast("int").alias("plate_id"), "edge_no", "x1", "y1", "x2", "y2")


PLATE_EDGES_SQL = "WITH " + R.PLATE_FENCE_CTES + """,
num AS (SELECT a.key, CAST(a.rn AS INTEGER) AS edge_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
        FROM plate_r a JOIN plate_r b ON a.key = b.key AND b.rn = a.rn % a.n + 1)
SELECT key AS plate_id, edge_no, x1, y1, x2, y2 FROM num"""


def plate_fence_checks(spark: SparkSession, source: str) -> DataFrame:
    """Per plate in the vertices or the dimension: ring defects and dimension gaps."""
    coords = load(spark, source, "base_plate_coordinates")
    verts = fence_ops.vertices(coords, "plate_id", "lng", "lat")
    fences = fence_ops.fence_table(verts)
    per_vertex = verts.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("vertex_count"),
        (F.count(F.lit(1)) - F.countDistinct("sort_id")).cast("int").alias("sort_ties"),
        F.countDistinct("x", "y").alias("_distinct"))
    closing = (F.size("ring") >= 2) & (F.col("ring")[0] == F.element_at("ring", -1))
    ring_ends = fences.select("key", closing.alias("closing_repeat"))
    rings = per_vertex.join(ring_ends, "key").withColumnRenamed("key", "plate_id")
    plates = load(spark, source, "base_plate").select("plate_id", "district_id")
    districts = load(spark, source, "base_district").select("district_id").distinct() \
        .withColumn("_known", F.lit(True))
    dim = plates.join(districts, "district_id", "left").groupBy("plate_id").agg(
        F.count(F.lit(1)).cast("int").alias("base_plate_rows"),
        F.max(F.col("_known").isNull()).alias("district_missing"))
    out = rings.join(dim, "plate_id", "full")
    return out.select(
        F.col("plate_id").cast("int"),
        F.coalesce("vertex_count", F.lit(0)).alias("vertex_count"),
        F.coalesce("sort_ties", F.lit(0)).alias("sort_ties"),
        F.coalesce("closing_repeat", F.lit(False)).alias("closing_repeat"),
        (F.coalesce("_distinct", F.lit(0)) < 3).alias("degenerate"),
        F.coalesce("base_plate_rows", F.lit(0)).alias("base_plate_rows"),
        F.coalesce("district_missing", F.lit(False)).alias("district_missing"))


PLATE_FENCE_CHECKS_SQL = "WITH " + R.PLATE_FENCE_CTES + """,
rv AS (SELECT key, CAST(count(*) AS INTEGER) AS vertex_count,
              CAST(count(*) - count(DISTINCT sort_id) AS INTEGER) AS sort_ties,
              count(DISTINCT (x, y)) AS nd FROM plate_v GROUP BY key),
ends AS (SELECT a.key, a.n >= 2 AND a.x = b.x AND a.y = b.y AS closing_repeat
         FROM plate_r a JOIN plate_r b ON a.key = b.key AND a.rn = 1 AND b.rn = b.n),
dim AS (SELECT b.plate_id, CAST(count(*) AS INTEGER) AS base_plate_rows,
               bool_or(d.district_id IS NULL) AS district_missing
        FROM base_plate b LEFT JOIN (SELECT DISTINCT district_id FROM base_district) d
        ON b.district_id = d.district_id GROUP BY b.plate_id),
ids AS (SELECT key AS plate_id FROM rv UNION SELECT plate_id FROM dim)
SELECT ids.plate_id, coalesce(rv.vertex_count, 0) AS vertex_count, coalesce(rv.sort_ties, 0) AS sort_ties,
       coalesce(ends.closing_repeat, false) AS closing_repeat, coalesce(rv.nd, 0) < 3 AS degenerate,
       coalesce(dim.base_plate_rows, 0) AS base_plate_rows,
       coalesce(dim.district_missing, false) AS district_missing
FROM ids LEFT JOIN rv ON ids.plate_id = rv.key LEFT JOIN ends ON ids.plate_id = ends.key
LEFT JOIN dim ON ids.plate_id = dim.plate_id"""


def cycle_fence_checks(spark: SparkSession, source: str) -> DataFrame:
    """Per cycle name: vertex rows, padded texts, sort ties, trim collisions, degeneracy."""
    coords = load(spark, source, "base_consume_cycle_coordinates")
    per_name = coords.groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("vertex_count"),
        F.count(F.when(is_padded("lng") | is_padded("lat"), 1)).cast("int").alias("padded_texts"),
        (F.count(F.lit(1)) - F.countDistinct("sort_id")).cast("int").alias("sort_ties"),
        F.countDistinct(coordinate_e7("lng"), coordinate_e7("lat")).alias("_distinct"))
    trimmed = per_name.select("name", F.regexp_replace("name", r"^\s+|\s+$", "").alias("_trimmed"))
    collisions = trimmed.groupBy("_trimmed").agg(F.count(F.lit(1)).alias("_names"))
    return (per_name.join(trimmed, "name").join(collisions, "_trimmed")
                    .select("name", "vertex_count", "padded_texts", "sort_ties",
                            (F.col("_names") > 1).alias("trim_collision"),
                            (F.col("_distinct") < 3).alias("degenerate")))


CYCLE_FENCE_CHECKS_SQL = f"""
WITH n AS (SELECT name, CAST(count(*) AS INTEGER) AS vertex_count,
                  CAST(count(*) FILTER (WHERE {_padded_sql('lng')} OR {_padded_sql('lat')}) AS INTEGER) AS padded_texts,
                  CAST(count(*) - count(DISTINCT sort_id) AS INTEGER) AS sort_ties,
                  count(DISTINCT ({R.e7_text('lng')}, {R.e7_text('lat')})) AS nd
           FROM base_consume_cycle_coordinates GROUP BY name)
SELECT name, vertex_count, padded_texts, sort_ties,
       (SELECT count(*) FROM n m WHERE regexp_replace(m.name, '^\\s+|\\s+$', '', 'g')
                                      = regexp_replace(n.name, '^\\s+|\\s+$', '', 'g')) > 1 AS trim_collision,
       nd < 3 AS degenerate
FROM n"""
