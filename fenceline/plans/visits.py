"""Visit jobs: which plate is each sensed visit in, and reports over located visits.

``visitor_plates`` is the batch job that recomputes ``st_visitor_map.plate_id``
and writes ``st_plate_visitor_map``. The reports re-use the same lookup; none of
them shuffles the visits for the lookup itself (the fence index is broadcast
after a size check), and their aggregates are ordinary partial + final hash
aggregates on small keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import nearest, spatial
from fenceline.operators.enrich import lookup_left
from fenceline.plans import reference_sql as R
from fenceline.plans.common import (VISIT_COLUMNS, home_plates, lower_mac, plate_fences,
                                    plate_hierarchy_rows, visit_plates)
from fenceline.sources.sinks import sink_table_overwrite
from fenceline.sources.tables import load

VISITOR_PLATES_TABLE = "st_plate_visitor_map"


def visitor_plates(spark: SparkSession, source: str,
                   target: str = VISITOR_PLATES_TABLE) -> DataFrame:
    """Recompute every visit's plate and replace catalog table ``target``.

    One row per input row, repeats kept; the seven visit columns pass through and
    ``plate_id`` is the smallest containing plate, 0 when the point is invalid or
    in no plate. Returns the written table.
    """
    return sink_table_overwrite(visit_plates(spark, source), target)


VISITOR_PLATES_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                      + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT type, user_mac, longitude, latitude, case_id, city, create_time, plate AS plate_id FROM loc""")


def _visit_points(spark: SparkSession, source: str) -> DataFrame:
    visits = load(spark, source, "st_visitor_map").select(*VISIT_COLUMNS)
    return with_point(visits, "longitude", "latitude", "_px", "_py")


def visit_plate_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Every (visit row, plate containing it) pair with ``on_boundary``."""
    pairs = spatial.polygon_join(_visit_points(spark, source), plate_fences(spark, source),
                                 "_px", "_py", key_out="_key", boundary_out="on_boundary")
    return pairs.select(*VISIT_COLUMNS, F.col("_key").cast("int").alias("plate_id"), "on_boundary")


VISIT_PLATE_PAIRS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                         + R.points_cte("vp", "st_visitor_map", "longitude", "latitude") + ","
                         + R.containment_ctes("vp", "pairs") + """
SELECT type, user_mac, longitude, latitude, case_id, city, create_time,
       CAST(pairs.key AS INTEGER) AS plate_id, pairs.on_b AS on_boundary
FROM vp JOIN pairs ON vp.rid = pairs.rid""")


def visits_in_many_plates(spark: SparkSession, source: str) -> DataFrame:
    """Visit rows whose point lies in two or more plates, with those plates ascending."""
    tagged = spatial.with_containing(_visit_points(spark, source), plate_fences(spark, source),
                                     "_px", "_py", out="_hits")
    ids = F.array_sort(F.array_distinct(F.transform("_hits", lambda h: h["key"].cast("int"))))
    return (tagged.withColumn("plate_ids", ids)
                  .withColumn("plate_count", F.size("plate_ids"))
                  .where(F.col("plate_count") >= 2)
                  .select(*VISIT_COLUMNS, "plate_count", "plate_ids"))


VISITS_IN_MANY_PLATES_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.points_cte("vp", "st_visitor_map", "longitude", "latitude") + ","
                             + R.containment_ctes("vp", "pairs") + """,
many AS (SELECT rid, list(DISTINCT CAST(key AS INTEGER) ORDER BY CAST(key AS INTEGER)) AS plate_ids
         FROM pairs GROUP BY rid HAVING count(DISTINCT key) >= 2)
SELECT type, user_mac, longitude, latitude, case_id, city, create_time,
       CAST(len(plate_ids) AS INTEGER) AS plate_count, plate_ids
FROM vp JOIN many ON vp.rid = many.rid""")


def plate_border_visits(spark: SparkSession, source: str) -> DataFrame:
    """Per plate: visit pairs inside it and those lying exactly on its border."""
    pairs = visit_plate_pairs(spark, source)
    return pairs.groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("inside_visits"),
        F.count(F.when(F.col("on_boundary"), 1)).alias("border_visits"))


PLATE_BORDER_VISITS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                           + R.points_cte("vp", "st_visitor_map", "longitude", "latitude") + ","
                           + R.containment_ctes("vp", "pairs") + """
SELECT CAST(key AS INTEGER) AS plate_id, count(*) AS inside_visits,
       count(*) FILTER (WHERE on_b) AS border_visits
FROM pairs GROUP BY key""")


def visit_nearest_plate(spark: SparkSession, source: str) -> DataFrame:
    """Each visit with the plate whose circle holds it, else the nearest box centre; 0 if invalid."""
    tagged = nearest.nearest_area(_visit_points(spark, source), plate_fences(spark, source),
                                  "_px", "_py", out="_nearest", sentinel=0)
    return tagged.select(*VISIT_COLUMNS, F.col("_nearest").cast("int").alias("nearest_plate_id"))


VISIT_NEAREST_PLATE_SQL = ("WITH " + R.PLATE_FENCE_CTES + """,
cycle_box AS (
  SELECT key, CAST(xmin + xmax AS BIGINT) AS sx, CAST(ymin + ymax AS BIGINT) AS sy,
         CAST(xmax - xmin AS DOUBLE) * CAST(xmax - xmin AS DOUBLE)
           + CAST(ymax - ymin AS DOUBLE) * CAST(ymax - ymin AS DOUBLE) AS r2
  FROM plate_box),"""
                           + R.points_cte("vp", "st_visitor_map", "longitude", "latitude") + ","
                           + R.nearest_cte("vp", "near").replace("coalesce(b.cycle, '')", "coalesce(b.cycle, 0)") + """
SELECT type, user_mac, longitude, latitude, case_id, city, create_time,
       CAST(cycle AS INTEGER) AS nearest_plate_id FROM near""")


def visitor_plate_districts(spark: SparkSession, source: str) -> DataFrame:
    """Located visits left-joined to ``base_plate``: a row per matching plate row, else null district."""
    visits = visit_plates(spark, source)
    tagged = lookup_left(visits, load(spark, source, "base_plate"), "plate_id", ["district_id"])
    return tagged.select(*VISIT_COLUMNS, "plate_id", "district_id")


VISITOR_PLATE_DISTRICTS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                               + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT type, user_mac, longitude, latitude, case_id, city, create_time, plate AS plate_id,
       b.district_id
FROM loc LEFT JOIN base_plate b ON loc.plate = b.plate_id""")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("visit_date", F.to_date("create_time"))


def plate_daily_visits(spark: SparkSession, source: str) -> DataFrame:
    """Visits and distinct devices (case-insensitive) per located plate and calendar day."""
    visits = _dated(visit_plates(spark, source))
    return (visits.where((F.col("plate_id") != 0) & F.col("create_time").isNotNull())
                  .groupBy("plate_id", "visit_date")
                  .agg(F.count(F.lit(1)).alias("visits"),
                       F.countDistinct(lower_mac("user_mac")).alias("visitors")))


PLATE_DAILY_VISITS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                          + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT plate AS plate_id, CAST(create_time AS DATE) AS visit_date, count(*) AS visits,
       count(DISTINCT lower(user_mac)) AS visitors
FROM loc WHERE plate <> 0 AND create_time IS NOT NULL GROUP BY 1, 2""")


def plate_hourly_profile(spark: SparkSession, source: str) -> DataFrame:
    """Visits per located plate and hour of day (0-23) of ``create_time``."""
    visits = visit_plates(spark, source)
    return (visits.where((F.col("plate_id") != 0) & F.col("create_time").isNotNull())
                  .groupBy("plate_id", F.hour("create_time").cast("int").alias("visit_hour"))
                  .agg(F.count(F.lit(1)).alias("visits")))


PLATE_HOURLY_PROFILE_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                            + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT plate AS plate_id, CAST(hour(create_time) AS INTEGER) AS visit_hour, count(*) AS visits
FROM loc WHERE plate <> 0 AND create_time IS NOT NULL GROUP BY 1, 2""")


def district_daily_visits(spark: SparkSession, source: str) -> DataFrame:
    """Visits per district and day through the plate hierarchy (two districts count twice)."""
    visits = _dated(visit_plates(spark, source))
    per_plate = (visits.where((F.col("plate_id") != 0) & F.col("create_time").isNotNull())
                       .groupBy("plate_id", "visit_date").agg(F.count(F.lit(1)).alias("visits")))
    hier = plate_hierarchy_rows(spark, source)
    return (per_plate.join(hier, "plate_id")
                     .groupBy("district_id", "district_name", "visit_date")
                     .agg(F.sum("visits").alias("visits"))
                     .select("district_id", "district_name", "visit_date", "visits"))


PLATE_HIERARCHY_CTE = """
hier AS (SELECT b.plate_id, b.plate_name, b.district_id, d.district_name
         FROM base_plate b JOIN base_district d ON b.district_id = d.district_id)"""

DISTRICT_DAILY_VISITS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + ","
                             + PLATE_HIERARCHY_CTE + """
SELECT h.district_id, h.district_name, CAST(create_time AS DATE) AS visit_date, count(*) AS visits
FROM loc JOIN hier h ON loc.plate = h.plate_id
WHERE plate <> 0 AND create_time IS NOT NULL GROUP BY 1, 2, 3""")


def plate_visitors_approx(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per located plate (HyperLogLog++, relative error ``rsd``)."""
    visits = visit_plates(spark, source)
    return (visits.where(F.col("plate_id") != 0)
                  .groupBy("plate_id")
                  .agg(F.approx_count_distinct(lower_mac("user_mac"), rsd).cast("double")
                        .alias("visitors_estimate")))


def top_plates_by_district(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Within each district, the ``top`` plates by visits (ties to the smaller plate id)."""
    visits = visit_plates(spark, source)
    per_plate = (visits.where(F.col("plate_id") != 0)
                       .groupBy("plate_id").agg(F.count(F.lit(1)).alias("visits")))
    hier = plate_hierarchy_rows(spark, source).select("plate_id", "district_id")
    ranked = per_plate.join(hier, "plate_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("district_id")
                                    .orderBy(F.desc("visits"), F.asc("plate_id"))))
    return ranked.where(F.col("rank") <= top).select(
        "district_id", F.col("rank").cast("int"), "plate_id", "visits")


TOP_PLATES_BY_DISTRICT_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                              + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + ","
                              + PLATE_HIERARCHY_CTE + """,
per_plate AS (SELECT plate AS plate_id, count(*) AS visits FROM loc WHERE plate <> 0 GROUP BY 1),
ranked AS (SELECT h.district_id, p.plate_id, p.visits,
                  row_number() OVER (PARTITION BY h.district_id ORDER BY p.visits DESC, p.plate_id) AS rnk
           FROM per_plate p JOIN hier h ON p.plate_id = h.plate_id)
SELECT district_id, CAST(rnk AS INTEGER) AS rank, plate_id, visits FROM ranked WHERE rnk <= 5""")


def visitor_plate_span(spark: SparkSession, source: str) -> DataFrame:
    """Per device (case-insensitive) and located plate: visits, first and last visit time."""
    visits = visit_plates(spark, source)
    return (visits.where(F.col("plate_id") != 0)
                  .groupBy(lower_mac("user_mac").alias("mac"), "plate_id")
                  .agg(F.count(F.lit(1)).alias("visits"),
                       F.min("create_time").alias("first_seen"),
                       F.max("create_time").alias("last_seen")))


VISITOR_PLATE_SPAN_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                          + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT lower(user_mac) AS mac, plate AS plate_id, count(*) AS visits,
       min(create_time) AS first_seen, max(create_time) AS last_seen
FROM loc WHERE plate <> 0 GROUP BY 1, 2""")


def top_visitors(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """The ``top`` devices by visits (ties by address), with their distinct located plates.

    Counting is a partial + final aggregate per device, so even the placeholder
    address holding a tenth of all rows is pre-aggregated before the shuffle; the
    ranking then runs over one small row per device.
    """
    visits = visit_plates(spark, source)
    per_device = visits.groupBy(lower_mac("user_mac").alias("mac")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct(F.when(F.col("plate_id") != 0, F.col("plate_id"))).alias("plates"))
    best = per_device.orderBy(F.desc("visits"), F.asc("mac")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("visits"), F.asc("mac"))).cast("int").alias("rank"),
        "mac", "visits", "plates")


TOP_VISITORS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                    + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """,
per AS (SELECT lower(user_mac) AS mac, count(*) AS visits,
               count(DISTINCT CASE WHEN plate <> 0 THEN plate END) AS plates
        FROM loc GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY visits DESC, mac) AS rnk, * FROM per)
SELECT CAST(rnk AS INTEGER) AS rank, mac, visits, plates FROM ranked WHERE rnk <= 20""")


def plate_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """How recomputed plates compare with the plate ids stored in ``st_visitor_map``."""
    visits = load(spark, source, "st_visitor_map").select(*VISIT_COLUMNS, F.col("plate_id").alias("_stored"))
    from fenceline.plans.common import locate_plate
    located = locate_plate(visits, plate_fences(spark, source), "longitude", "latitude", "plate_id")
    stored, new = F.col("_stored"), F.col("plate_id")
    status = (F.when(stored.isNull() & (new != 0), "filled")
               .when(stored.isNull(), "both_missing")
               .when(new == 0, "cleared")
               .when(stored == new, "same")
               .otherwise("changed"))
    return located.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("visits"))


PLATE_CHANGE_AUDIT_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                          + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT CASE WHEN plate_id IS NULL AND plate <> 0 THEN 'filled'
            WHEN plate_id IS NULL THEN 'both_missing'
            WHEN plate = 0 THEN 'cleared'
            WHEN plate_id = plate THEN 'same' ELSE 'changed' END AS status,
       count(*) AS visits
FROM loc GROUP BY 1""")


def uncovered_visit_cells(spark: SparkSession, source: str) -> DataFrame:
    """0.01 degree cells holding valid visits that lie in no plate: gaps in fence coverage."""
    visits = load(spark, source, "st_visitor_map").select("user_mac", "longitude", "latitude")
    pts = with_point(visits, "longitude", "latitude", "_px", "_py")
    located = spatial.locate_area(pts, plate_fences(spark, source), "_px", "_py",
                                  out="_plate", sentinel=0)
    gaps = located.where(F.col("_px").isNotNull() & (F.col("_plate") == 0))
    return (gaps.groupBy(spatial.floor_div(F.col("_px"), 100_000).cast("int").alias("cell_x"),
                         spatial.floor_div(F.col("_py"), 100_000).cast("int").alias("cell_y"))
                .agg(F.count(F.lit(1)).alias("visits"),
                     F.countDistinct(lower_mac("user_mac")).alias("visitors")))


UNCOVERED_VISIT_CELLS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT CAST(floor(px / 100000) AS INTEGER) AS cell_x, CAST(floor(py / 100000) AS INTEGER) AS cell_y,
       count(*) AS visits, count(DISTINCT lower(user_mac)) AS visitors
FROM loc WHERE px IS NOT NULL AND plate = 0 GROUP BY 1, 2""")


def visits_near_home(spark: SparkSession, source: str) -> DataFrame:
    """Per sales site: located visits, and those inside one of the device's home plates.

    A device's home plates are gathered once per device (a small set each) and
    joined to visits on the lower-cased address; the visit side is
    pre-aggregated per (site, device, plate) first, so a hot device or site
    costs one row per group rather than one per visit in the shuffle.
    """
    fences = plate_fences(spark, source)
    visits = visit_plates(spark, source, fences)
    per_group = (visits.groupBy("case_id", lower_mac("user_mac").alias("mac"), "plate_id")
                       .agg(F.count(F.lit(1)).alias("n")))
    homes = (home_plates(spark, source, fences).where(F.col("plate_id") != 0)
             .select(lower_mac("mac").alias("mac"), "plate_id").distinct()
             .withColumn("_home", F.lit(True)))
    joined = per_group.join(homes, ["mac", "plate_id"], "left")
    return joined.groupBy("case_id").agg(
        F.coalesce(F.sum(F.when(F.col("plate_id") != 0, F.col("n"))), F.lit(0)).cast("bigint")
         .alias("located_visits"),
        F.coalesce(F.sum(F.when((F.col("plate_id") != 0) & F.col("_home").isNotNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("home_plate_visits"))


VISITS_NEAR_HOME_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                        + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + ","
                        + R.located_plates("td_home_geospatial_new", "home_longitude", "home_latitude", "home") + """,
hp AS (SELECT DISTINCT lower(mac) AS mac, plate FROM home WHERE plate <> 0)
SELECT case_id, count(*) FILTER (WHERE loc.plate <> 0) AS located_visits,
       count(*) FILTER (WHERE loc.plate <> 0 AND hp.mac IS NOT NULL) AS home_plate_visits
FROM loc LEFT JOIN hp ON lower(loc.user_mac) = hp.mac AND loc.plate = hp.plate
GROUP BY case_id""")
