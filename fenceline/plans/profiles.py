"""One wide row per device over all tables that know it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.plans import reference_sql as R
from fenceline.plans.common import PLACEHOLDER_MAC, cycle_fences, locate_plate, lower_mac, nearest_cycle, plate_fences
from fenceline.sources.tables import load


def device_profile(spark: SparkSession, source: str) -> DataFrame:
    """Where each device lives, works and shops, and how it visits sales sites.

    Devices are lower-cased addresses of any of the three tables, without the
    placeholder. Lists hold distinct values in ascending order and are empty when there
    is nothing to list. Home and work positions are located together; then all tables
    give partial rows that one aggregate by device merges, instead of a chain of joins.
    """
    positions = load(spark, source, "td_home_geospatial_new").select(
        "mac", F.lit("home").alias("kind"), F.col("home_longitude").alias("lng"), F.col("home_latitude").alias("lat")).union(
        load(spark, source, "td_work_geospatial_new").select("mac", F.lit("work"), "work_longitude", "work_latitude"))
    positions = locate_plate(positions, plate_fences(spark, source), "lng", "lat", out="plate")
    positions = nearest_cycle(positions, cycle_fences(spark, source), "lng", "lat", out="cycle")
    lists = {f"{kind}_{what}s": F.when((F.col("kind") == kind) & (F.col(what) != none), F.col(what))
             for what, none in (("plate", 0), ("cycle", "")) for kind in ("home", "work")}
    lived = positions.select(lower_mac("mac").alias("mac"), *[value.alias(name) for name, value in lists.items()])
    # One row for each device and site, so that counting these rows counts sites.
    visited = load(spark, source, "st_visitor_map").groupBy(lower_mac("user_mac").alias("mac"), "case_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("create_time").alias("first_visit"), F.max("create_time").alias("last_visit"))
    rows = lived.unionByName(visited, allowMissingColumns=True).where(F.col("mac") != PLACEHOLDER_MAC)
    return rows.groupBy("mac").agg(
        *[F.array_sort(F.collect_set(name)).alias(name) for name in lists],
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.count("case_id").alias("sites"),
        F.min("first_visit").alias("first_visit"), F.max("last_visit").alias("last_visit"))


def _listed(column: str, none: str) -> str:
    return f"coalesce(list(DISTINCT {column} ORDER BY {column}) FILTER (WHERE {column} <> {none}), [])"


def _positions_sql(kind: str) -> str:
    table, lng, lat = f"td_{kind}_geospatial_new", f"{kind}_longitude", f"{kind}_latitude"
    return (R.located_plates(table, lng, lat, kind) + "," + R.points_cte(f"{kind}_c", table, lng, lat) + ","
            + R.nearest_cte(f"{kind}_c", f"{kind}_near") + f""",
{kind}_plate AS (SELECT lower(mac) AS mac, {_listed('plate', '0')} AS plates FROM {kind} GROUP BY 1),
{kind}_cycle AS (SELECT lower(mac) AS mac, {_listed('cycle', "''")} AS cycles FROM {kind}_near GROUP BY 1)""")


DEVICE_PROFILE_SQL = ("WITH " + R.PLATE_FENCE_CTES + "," + R.CYCLE_FENCE_CTES + ","
                      + _positions_sql("home") + "," + _positions_sql("work") + f""",
visit AS (SELECT lower(user_mac) AS mac, count(*) AS visits, count(DISTINCT case_id) AS sites,
                 min(create_time) AS first_visit, max(create_time) AS last_visit FROM st_visitor_map GROUP BY 1),
device AS (SELECT mac FROM home_plate UNION SELECT mac FROM work_plate UNION SELECT mac FROM visit)
SELECT mac, coalesce(hp.plates, []) AS home_plates, coalesce(wp.plates, []) AS work_plates,
       coalesce(hc.cycles, []) AS home_cycles, coalesce(wc.cycles, []) AS work_cycles,
       coalesce(visits, 0) AS visits, coalesce(sites, 0) AS sites, first_visit, last_visit
FROM device LEFT JOIN home_plate hp USING (mac) LEFT JOIN work_plate wp USING (mac)
  LEFT JOIN home_cycle hc USING (mac) LEFT JOIN work_cycle wc USING (mac) LEFT JOIN visit USING (mac)
WHERE mac <> '{PLACEHOLDER_MAC}'""")
