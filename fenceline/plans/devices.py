"""Device jobs: home and work positions tagged with plates and consume cycles.

``home_consume_cycles`` / ``work_consume_cycles`` assign each position the
shopping area whose bounding circle holds it, else the one with the nearest box
centre, and write ``td_home_geospatial_consume_cycle`` /
``td_work_geospatial_consume_cycle``; ``consume_cycle_refresh`` runs both from one
fence build. ``device_work_plates`` locates work positions in plates, adds the
district and writes ``td_geo_info_spark``. The remaining functions are reports
over the same lookups. Device addresses are compared lower-cased throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import nearest, spatial
from fenceline.operators.enrich import lookup_left, project_columns
from fenceline.operators.hull import widest_distance
from fenceline.plans import reference_sql as R
from fenceline.plans.common import (cycle_fences, home_plates as home_plate_rows, lower_mac,
                                    nearest_cycle, plate_fences, plate_hierarchy_rows,
                                    work_plates)
from fenceline.sources.sinks import sink_routed, sink_table_overwrite
from fenceline.sources.tables import JdbcConnection, load

HOME_CYCLE_TABLE = "td_home_geospatial_consume_cycle"
WORK_CYCLE_TABLE = "td_work_geospatial_consume_cycle"
WORK_PLATE_TABLE = "td_geo_info_spark"

HOME_COLS = ["mac", "home_longitude", "home_latitude", "type"]
WORK_COLS = ["mac", "work_longitude", "work_latitude", "type"]


def home_plates(spark: SparkSession, source: str) -> DataFrame:
    """Every home row with ``plate_id``: smallest plate holding the point, 0 if none or invalid."""
    return home_plate_rows(spark, source).select(*HOME_COLS, "plate_id")


HOME_PLATES_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                   + R.located_plates("td_home_geospatial_new", "home_longitude", "home_latitude", "loc") + """
SELECT mac, home_longitude, home_latitude, type, plate AS plate_id FROM loc""")


def device_work_plates(spark: SparkSession, source: str, conn: JdbcConnection | None = None,
                       target: str = WORK_PLATE_TABLE) -> DataFrame:
    """Locate ``td_geo_info_final`` work points, add the plate's district, write ``target``.

    The district comes from a left join to ``base_plate``: null when no row
    matches, and one row per listed district when a plate is listed twice. The
    result goes to the database when ``conn`` is given, else to the catalog.
    """
    works = work_plates(spark, source, "td_geo_info_final")
    tagged = lookup_left(works, load(spark, source, "base_plate"), "plate_id", ["district_id"])
    return sink_routed(project_columns(tagged, [*WORK_COLS, "plate_id", "district_id"]), target, conn)


DEVICE_WORK_PLATES_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                          + R.located_plates("td_geo_info_final", "work_longitude", "work_latitude", "loc") + """
SELECT mac, work_longitude, work_latitude, type, plate AS plate_id, b.district_id
FROM loc LEFT JOIN base_plate b ON loc.plate = b.plate_id""")


def _cycles(spark: SparkSession, source: str, table: str, cols: list[str],
            index: nearest.NearestIndex | None = None, **kw) -> DataFrame:
    rows = load(spark, source, table).select(*cols)
    fences = None if index is not None else cycle_fences(spark, source)
    return nearest_cycle(rows, fences, cols[1], cols[2], index=index, **kw)


def _home_cycles(spark: SparkSession, source: str, **kw) -> DataFrame:
    return _cycles(spark, source, "td_home_geospatial_new", HOME_COLS, **kw)


def _work_cycles(spark: SparkSession, source: str, **kw) -> DataFrame:
    return _cycles(spark, source, "td_work_geospatial_new", WORK_COLS, **kw)


def home_consume_cycles(spark: SparkSession, source: str,
                        target: str = HOME_CYCLE_TABLE) -> DataFrame:
    """Each home row with its consume cycle ('' when invalid); replaces catalog ``target``."""
    return sink_table_overwrite(_home_cycles(spark, source).select(*HOME_COLS, "consume_cycle"), target)


def work_consume_cycles(spark: SparkSession, source: str,
                        target: str = WORK_CYCLE_TABLE) -> DataFrame:
    """Each work row with its consume cycle ('' when invalid); replaces catalog ``target``."""
    return sink_table_overwrite(_work_cycles(spark, source).select(*WORK_COLS, "consume_cycle"), target)


HOME_CONSUME_CYCLES_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                           + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                           + R.nearest_cte("hp", "near") + """
SELECT mac, home_longitude, home_latitude, type, cycle AS consume_cycle FROM near""")

WORK_CONSUME_CYCLES_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                           + R.points_cte("wp", "td_work_geospatial_new", "work_longitude", "work_latitude") + ","
                           + R.nearest_cte("wp", "near") + """
SELECT mac, work_longitude, work_latitude, type, cycle AS consume_cycle FROM near""")


def consume_cycle_refresh(spark: SparkSession, source: str, home_target: str = HOME_CYCLE_TABLE,
                          work_target: str = WORK_CYCLE_TABLE) -> DataFrame:
    """Refresh both consume-cycle tables from one fence build; return both, tagged by position.

    The cycle fences and their nearest index are built once; both writes use them.
    """
    index = nearest.centre_index(cycle_fences(spark, source))
    home = _home_cycles(spark, source, index=index).select(*HOME_COLS, "consume_cycle")
    work = _work_cycles(spark, source, index=index).select(*WORK_COLS, "consume_cycle")
    home_out = sink_table_overwrite(home, home_target)
    work_out = sink_table_overwrite(work, work_target)
    same = {c: c for c in ("mac", "longitude", "latitude", "type", "consume_cycle")}
    home_cols, work_cols = [{"position": F.lit(kind)} | same | {c: f"{kind}_{c}" for c in ("longitude", "latitude")}
                            for kind in ("home", "work")]
    return project_columns(home_out, home_cols).unionByName(project_columns(work_out, work_cols))


CONSUME_CYCLE_REFRESH_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                             + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                             + R.nearest_cte("hp", "hnear") + ","
                             + R.points_cte("wp", "td_work_geospatial_new", "work_longitude", "work_latitude") + ","
                             + R.nearest_cte("wp", "wnear") + """
SELECT 'home' AS position, mac, home_longitude AS longitude, home_latitude AS latitude, type,
       cycle AS consume_cycle FROM hnear
UNION ALL
SELECT 'work', mac, work_longitude, work_latitude, type, cycle FROM wnear""")


def _home_points(spark: SparkSession, source: str) -> DataFrame:
    homes = load(spark, source, "td_home_geospatial_new").select(*HOME_COLS)
    return with_point(homes, "home_longitude", "home_latitude", "_px", "_py")


def cycle_circle_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Every (home row, cycle whose bounding circle holds it) with the distance to the centre."""
    pairs = spatial.circle_join(_home_points(spark, source), cycle_fences(spark, source),
                                "_px", "_py", key_out="name", distance_out="distance")
    return pairs.select("mac", "home_longitude", "home_latitude", "name", "distance")


CIRCLE_PAIRS_CTE = """
held AS (
  SELECT p.rid, c.key,
         (CAST(2 * p.px - c.sx AS DOUBLE) * CAST(2 * p.px - c.sx AS DOUBLE)
          + CAST(2 * p.py - c.sy AS DOUBLE) * CAST(2 * p.py - c.sy AS DOUBLE)) AS d2, c.r2
  FROM hp p JOIN cycle_box c ON p.px IS NOT NULL)"""

CYCLE_CIRCLE_PAIRS_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                          + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                          + CIRCLE_PAIRS_CTE + """
SELECT mac, home_longitude, home_latitude, held.key AS name, sqrt(held.d2) / 2.0e7 AS distance
FROM hp JOIN held ON hp.rid = held.rid WHERE held.d2 <= held.r2""")


def homes_in_many_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Home rows whose point lies in two or more cycle circles, with the names ascending."""
    tagged = spatial.with_circles(_home_points(spark, source), cycle_fences(spark, source),
                                  "_px", "_py", out="_held")
    names = F.array_sort(F.array_distinct(F.transform("_held", lambda h: h["key"])))
    return (tagged.withColumn("cycles", names)
                  .withColumn("cycle_count", F.size("cycles"))
                  .where(F.col("cycle_count") >= 2)
                  .select("mac", "home_longitude", "home_latitude", "cycle_count", "cycles"))


HOMES_IN_MANY_CYCLES_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                            + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                            + CIRCLE_PAIRS_CTE + """,
many AS (SELECT rid, list(DISTINCT key ORDER BY key) AS cycles FROM held WHERE d2 <= r2
         GROUP BY rid HAVING count(DISTINCT key) >= 2)
SELECT mac, home_longitude, home_latitude, CAST(len(cycles) AS INTEGER) AS cycle_count, cycles
FROM hp JOIN many ON hp.rid = many.rid""")


def home_cycle_distance(spark: SparkSession, source: str) -> DataFrame:
    """Valid home rows with their cycle, whether inside its circle, and distance to its centre."""
    tagged = nearest_cycle(load(spark, source, "td_home_geospatial_new").select(*HOME_COLS),
                           cycle_fences(spark, source), "home_longitude", "home_latitude",
                           score_out="_score", d2_out="_d2")
    return (tagged.where(F.col("_d2").isNotNull())
                  .select("mac", "home_longitude", "home_latitude", "consume_cycle",
                          (F.col("_score") == 0).alias("in_circle"),
                          spatial.distance_degrees(F.col("_d2")).alias("distance")))


HOME_CYCLE_DISTANCE_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                           + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                           + R.nearest_cte("hp", "near") + """
SELECT mac, home_longitude, home_latitude, cycle AS consume_cycle, cycle_score = 0 AS in_circle,
       sqrt(cycle_d2) / 2.0e7 AS distance
FROM near WHERE cycle_d2 IS NOT NULL""")


def cycle_distance_quantiles_approx(spark: SparkSession, source: str,
                                    accuracy: int = 100_000) -> DataFrame:
    """Per cycle: assigned homes and approximate median / 90th percentile distance to the centre.

    ``percentile_approx`` keeps a mergeable sketch per cycle, so a cycle holding
    a third of all homes is summarised in partial aggregates, never sorted in
    one task.
    """
    dist = home_cycle_distance(spark, source)
    agg = dist.groupBy("consume_cycle").agg(
        F.count(F.lit(1)).alias("homes"),
        F.percentile_approx("distance", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("consume_cycle", "homes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _assigned(df: DataFrame) -> DataFrame:
    return df.where(F.col("consume_cycle") != "").select(lower_mac("mac").alias("mac"), "consume_cycle")


def cycle_catchment(spark: SparkSession, source: str) -> DataFrame:
    """Per cycle name: home and work rows assigned to it and their distinct devices."""
    fences = cycle_fences(spark, source)
    index = nearest.centre_index(fences)
    home = _assigned(_home_cycles(spark, source, index=index))
    work = _assigned(_work_cycles(spark, source, index=index))
    names = load(spark, source, "base_consume_cycle_coordinates").select(
        F.col("name").alias("consume_cycle")).distinct()
    h = home.groupBy("consume_cycle").agg(F.count(F.lit(1)).alias("home_rows"),
                                         F.countDistinct("mac").alias("home_devices"))
    w = work.groupBy("consume_cycle").agg(F.count(F.lit(1)).alias("work_rows"),
                                         F.countDistinct("mac").alias("work_devices"))
    out = names.join(h, "consume_cycle", "left").join(w, "consume_cycle", "left")
    return out.select("consume_cycle",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("home_rows", "home_devices", "work_rows", "work_devices")])


CYCLE_CATCHMENT_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                       + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                       + R.nearest_cte("hp", "hnear") + ","
                       + R.points_cte("wp", "td_work_geospatial_new", "work_longitude", "work_latitude") + ","
                       + R.nearest_cte("wp", "wnear") + """,
h AS (SELECT cycle, count(*) AS n, count(DISTINCT lower(mac)) AS d FROM hnear WHERE cycle <> '' GROUP BY 1),
w AS (SELECT cycle, count(*) AS n, count(DISTINCT lower(mac)) AS d FROM wnear WHERE cycle <> '' GROUP BY 1),
names AS (SELECT DISTINCT name FROM base_consume_cycle_coordinates)
SELECT name AS consume_cycle, coalesce(h.n, 0) AS home_rows, coalesce(h.d, 0) AS home_devices,
       coalesce(w.n, 0) AS work_rows, coalesce(w.d, 0) AS work_devices
FROM names LEFT JOIN h ON names.name = h.cycle LEFT JOIN w ON names.name = w.cycle""")


def home_work_cycle_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Devices by (home cycle, work cycle), over devices present in both tables.

    Each side is first reduced to distinct (device, cycle), so a device
    contributes at most one row per pair of cycles it has, however many rows it
    holds.
    """
    fences = cycle_fences(spark, source)
    index = nearest.centre_index(fences)
    home = _assigned(_home_cycles(spark, source, index=index)) \
        .withColumnRenamed("consume_cycle", "home_cycle").distinct()
    work = _assigned(_work_cycles(spark, source, index=index)) \
        .withColumnRenamed("consume_cycle", "work_cycle").distinct()
    return (home.join(work, "mac").groupBy("home_cycle", "work_cycle")
                .agg(F.count(F.lit(1)).alias("devices")))


HOME_WORK_CYCLE_MATRIX_SQL = ("WITH " + R.CYCLE_FENCE_CTES + ","
                              + R.points_cte("hp", "td_home_geospatial_new", "home_longitude", "home_latitude") + ","
                              + R.nearest_cte("hp", "hnear") + ","
                              + R.points_cte("wp", "td_work_geospatial_new", "work_longitude", "work_latitude") + ","
                              + R.nearest_cte("wp", "wnear") + """,
h AS (SELECT DISTINCT lower(mac) AS mac, cycle FROM hnear WHERE cycle <> ''),
w AS (SELECT DISTINCT lower(mac) AS mac, cycle FROM wnear WHERE cycle <> '')
SELECT h.cycle AS home_cycle, w.cycle AS work_cycle, count(DISTINCT h.mac) AS devices
FROM h JOIN w ON h.mac = w.mac GROUP BY 1, 2""")


def _distinct_points(df: DataFrame, lng: str, lat: str) -> DataFrame:
    pts = with_point(df, lng, lat, "x", "y").where(F.col("x").isNotNull())
    return pts.select(lower_mac("mac").alias("mac"), "x", "y").distinct()


def _planar_degrees(dx: F.Column, dy: F.Column) -> F.Column:
    return F.sqrt(dx.cast("double") * dx.cast("double") + dy.cast("double") * dy.cast("double")) / 1.0e7


def home_work_distance(spark: SparkSession, source: str) -> DataFrame:
    """Per device with valid home and work points: the least home-to-work distance in degrees."""
    home = _distinct_points(load(spark, source, "td_home_geospatial_new"), "home_longitude", "home_latitude")
    work = _distinct_points(load(spark, source, "td_work_geospatial_new"), "work_longitude", "work_latitude")
    hc = home.groupBy("mac").agg(F.count(F.lit(1)).cast("int").alias("home_points"))
    wc = work.groupBy("mac").agg(F.count(F.lit(1)).cast("int").alias("work_points"))
    pairs = home.alias("h").join(work.alias("w"), "mac").select(
        "mac", _planar_degrees(F.col("h.x") - F.col("w.x"), F.col("h.y") - F.col("w.y")).alias("d"))
    best = pairs.groupBy("mac").agg(F.min("d").alias("distance"))
    return best.join(hc, "mac").join(wc, "mac").select("mac", "distance", "home_points", "work_points")


def _distinct_points_sql(table: str, lng: str, lat: str) -> str:
    return f"""SELECT DISTINCT lower(mac) AS mac, {R.e7_text(lng)} AS x, {R.e7_text(lat)} AS y FROM {table}
        WHERE {R.e7_text(lng)} IS NOT NULL AND {R.e7_text(lat)} IS NOT NULL"""


HOME_WORK_DISTANCE_SQL = f"""
WITH h AS ({_distinct_points_sql('td_home_geospatial_new', 'home_longitude', 'home_latitude')}),
w AS ({_distinct_points_sql('td_work_geospatial_new', 'work_longitude', 'work_latitude')}),
d AS (SELECT h.mac, min(sqrt(CAST(h.x - w.x AS DOUBLE) * CAST(h.x - w.x AS DOUBLE)
                             + CAST(h.y - w.y AS DOUBLE) * CAST(h.y - w.y AS DOUBLE)) / 1.0e7) AS distance
      FROM h JOIN w ON h.mac = w.mac GROUP BY h.mac)
SELECT d.mac, d.distance, CAST((SELECT count(*) FROM h WHERE h.mac = d.mac) AS INTEGER) AS home_points,
       CAST((SELECT count(*) FROM w WHERE w.mac = d.mac) AS INTEGER) AS work_points
FROM d"""


def device_position_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Devices with two or more distinct valid home points, and the widest distance between them.

    The widest distance comes from ``operators.hull.widest_distance``: a device's
    estimates are reduced to their convex hull in bounded chunks, so its cost stays
    near linear in its number of points.
    """
    home = _distinct_points(load(spark, source, "td_home_geospatial_new"), "home_longitude", "home_latitude")
    counts = home.groupBy("mac").agg(F.count(F.lit(1)).cast("int").alias("estimates")) \
                 .where(F.col("estimates") >= 2)
    multi = home.join(counts.select("mac"), "mac").withColumnRenamed("mac", "key")
    spread = widest_distance(multi).withColumnRenamed("key", "mac")
    return counts.join(spread, "mac").select("mac", "estimates", "spread")


DEVICE_POSITION_CONFLICTS_SQL = f"""
WITH h AS ({_distinct_points_sql('td_home_geospatial_new', 'home_longitude', 'home_latitude')}),
c AS (SELECT mac, CAST(count(*) AS INTEGER) AS estimates FROM h GROUP BY mac HAVING count(*) >= 2)
SELECT c.mac, c.estimates,
       max(sqrt(CAST(a.x - b.x AS DOUBLE) * CAST(a.x - b.x AS DOUBLE)
                + CAST(a.y - b.y AS DOUBLE) * CAST(a.y - b.y AS DOUBLE)) / 1.0e7) AS spread
FROM c JOIN h a ON a.mac = c.mac JOIN h b ON b.mac = c.mac
GROUP BY c.mac, c.estimates"""


def work_snapshot_drift(spark: SparkSession, source: str) -> DataFrame:
    """Per device in both work tables: smallest non-zero plate in each and whether they differ."""
    fences = plate_fences(spark, source)

    def per_device(table: str, out: str) -> DataFrame:
        rows = work_plates(spark, source, table, fences)
        return rows.groupBy(lower_mac("mac").alias("mac")).agg(
            F.coalesce(F.min(F.when(F.col("plate_id") != 0, F.col("plate_id"))), F.lit(0))
             .cast("int").alias(out))

    old = per_device("td_geo_info_final", "old_plate_id")
    new = per_device("td_work_geospatial_new", "new_plate_id")
    return old.join(new, "mac").select("mac", "old_plate_id", "new_plate_id",
                                       (F.col("old_plate_id") != F.col("new_plate_id")).alias("changed"))


WORK_SNAPSHOT_DRIFT_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                           + R.located_plates("td_geo_info_final", "work_longitude", "work_latitude", "o") + ","
                           + R.located_plates("td_work_geospatial_new", "work_longitude", "work_latitude", "n") + """,
od AS (SELECT lower(mac) AS mac, CAST(coalesce(min(plate) FILTER (WHERE plate <> 0), 0) AS INTEGER) AS p FROM o GROUP BY 1),
nd AS (SELECT lower(mac) AS mac, CAST(coalesce(min(plate) FILTER (WHERE plate <> 0), 0) AS INTEGER) AS p FROM n GROUP BY 1)
SELECT od.mac, od.p AS old_plate_id, nd.p AS new_plate_id, od.p <> nd.p AS changed
FROM od JOIN nd ON od.mac = nd.mac""")


def home_district_devices(spark: SparkSession, source: str) -> DataFrame:
    """Distinct devices per district, by the plates of their home positions."""
    homes = home_plate_rows(spark, source).where(F.col("plate_id") != 0) \
        .select(lower_mac("mac").alias("mac"), "plate_id").distinct()
    hier = plate_hierarchy_rows(spark, source)
    return (homes.join(hier, "plate_id").groupBy("district_id", "district_name")
                 .agg(F.countDistinct("mac").alias("devices")))


HOME_DISTRICT_DEVICES_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.located_plates("td_home_geospatial_new", "home_longitude", "home_latitude", "loc") + """,
hier AS (SELECT b.plate_id, b.district_id, d.district_name
         FROM base_plate b JOIN base_district d ON b.district_id = d.district_id)
SELECT h.district_id, h.district_name, count(DISTINCT lower(mac)) AS devices
FROM loc JOIN hier h ON loc.plate = h.plate_id WHERE loc.plate <> 0 GROUP BY 1, 2""")


def home_work_plate_flows(spark: SparkSession, source: str) -> DataFrame:
    """Devices by (home plate, work plate) over devices in both tables; plate 0 left out."""
    fences = plate_fences(spark, source)
    home = home_plate_rows(spark, source, fences).where(F.col("plate_id") != 0) \
        .select(lower_mac("mac").alias("mac"), F.col("plate_id").alias("home_plate_id")).distinct()
    work = work_plates(spark, source, "td_work_geospatial_new", fences).where(F.col("plate_id") != 0) \
        .select(lower_mac("mac").alias("mac"), F.col("plate_id").alias("work_plate_id")).distinct()
    return (home.join(work, "mac").groupBy("home_plate_id", "work_plate_id")
                .agg(F.count(F.lit(1)).alias("devices")))


HOME_WORK_PLATE_FLOWS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.located_plates("td_home_geospatial_new", "home_longitude", "home_latitude", "h") + ","
                             + R.located_plates("td_work_geospatial_new", "work_longitude", "work_latitude", "w") + """,
hd AS (SELECT DISTINCT lower(mac) AS mac, plate FROM h WHERE plate <> 0),
wd AS (SELECT DISTINCT lower(mac) AS mac, plate FROM w WHERE plate <> 0)
SELECT hd.plate AS home_plate_id, wd.plate AS work_plate_id, count(DISTINCT hd.mac) AS devices
FROM hd JOIN wd ON hd.mac = wd.mac GROUP BY 1, 2""")
