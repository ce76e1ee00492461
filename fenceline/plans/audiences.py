"""Who visits sales sites: where visitors live and work, and how their searches for a home run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.plans import reference_sql as R
from fenceline.plans.common import PLACEHOLDER_MAC, home_plates, lower_mac, plate_fences, work_plates
from fenceline.sources.tables import load

# A device that visits no site for longer than this begins a new search.
SEARCH_PAUSE_HOURS = 30 * 24


def _site_visits(spark: SparkSession, source: str) -> DataFrame:
    """Visits to a site by devices with an address of their own."""
    visits = load(spark, source, "st_visitor_map").select("case_id", lower_mac("user_mac").alias("mac"), "create_time")
    return visits.where(F.col("case_id").isNotNull() & (F.col("mac") != PLACEHOLDER_MAC))


def project_visitor_origins(spark: SparkSession, source: str) -> DataFrame:
    """Visitors of each site by the plate they live in and by the plate they work in, with their share.

    A visitor counts once in each of their plates, and under plate 0 when none is known.
    Plates are gathered for each device first, so that one join serves both positions.
    """
    fences = plate_fences(spark, source)
    homes, works = [located(spark, source, fences=fences).where("plate_id <> 0")
                    .select(lower_mac("mac").alias("mac"), F.lit(position).alias("position"), "plate_id")
                    for position, located in (("home", home_plates), ("work", work_plates))]

    def plates(position: str) -> Column:
        return F.collect_set(F.when(F.col("position") == position, F.col("plate_id"))).alias(position)

    def origins(position: str) -> Column:
        known = F.when(F.size(position) > 0, F.col(position)).otherwise(F.array(F.lit(0)))
        return F.transform(known, lambda plate: F.struct(F.lit(position).alias("position"), plate.alias("plate_id")))

    places = homes.union(works).groupBy("mac").agg(plates("home"), plates("work"))
    # One more entry without a position counts the visitor for the site itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("position"), F.lit(0).alias("plate_id")))
    counts = (_site_visits(spark, source).select("case_id", "mac").distinct().join(places, "mac", "left")
              .select("case_id", F.explode(F.concat(whole, origins("home"), origins("work"))).alias("origin"))
              .groupBy("case_id", "origin.position", "origin.plate_id").agg(F.count(F.lit(1)).alias("visitors")))
    everyone = F.max(F.when(F.col("position").isNull(), F.col("visitors"))).over(Window.partitionBy("case_id"))
    return counts.withColumn("share", F.col("visitors") / everyone).where("position IS NOT NULL")


PROJECT_VISITOR_ORIGINS_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                               + R.located_plates("td_home_geospatial_new", "home_longitude", "home_latitude", "h") + ","
                               + R.located_plates("td_work_geospatial_new", "work_longitude", "work_latitude", "w") + f""",
v AS (SELECT DISTINCT case_id, lower(user_mac) AS mac FROM st_visitor_map
      WHERE case_id IS NOT NULL AND lower(user_mac) <> '{PLACEHOLDER_MAC}'),
o AS (SELECT DISTINCT 'home' AS position, lower(mac) AS mac, plate FROM h WHERE plate <> 0
      UNION ALL SELECT DISTINCT 'work', lower(mac), plate FROM w WHERE plate <> 0),
e AS (SELECT v.case_id, p.position, coalesce(o.plate, 0) AS plate
      FROM v CROSS JOIN (VALUES ('home'), ('work')) p(position)
      LEFT JOIN o ON o.mac = v.mac AND o.position = p.position)
SELECT case_id, position, CAST(plate AS INTEGER) AS plate_id, count(*) AS visitors,
       count(*) / (SELECT count(*) FROM v WHERE v.case_id = e.case_id) AS share
FROM e GROUP BY 1, 2, 3""")


def site_house_searches(spark: SparkSession, source: str) -> DataFrame:
    """How many searches for a home touch each site, begin there, end there, or see no other site.

    Visits of a device belong to one search while each comes at most 30 days after the
    one before. Visits of one day always do, so only the first and last of each day
    are put in order: a device adds one row a day to the window, however often it is seen.
    """
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    daily = (_site_visits(spark, source).where(F.col("create_time").isNotNull())
             .groupBy("mac", F.to_date("create_time").alias("day"), "case_id")
             .agg(F.min("create_time").alias("first"), F.max("create_time").alias("last")))
    by_day = Window.partitionBy("mac").orderBy("day")
    before = F.lag("last").over(by_day)
    begins = F.when(before.isNull() | (F.col("first") > before + F.make_dt_interval(hours=F.lit(SEARCH_PAUSE_HOURS))), F.col("first"))
    # A search is named by its first instant.
    days = (daily.groupBy("mac", "day").agg(*span).withColumn("begins", begins)
            .select("mac", "day", F.max("begins").over(by_day).alias("began")))
    at_site = daily.join(days, ["mac", "day"]).groupBy("mac", "began", "case_id").agg(*span)
    searches = at_site.groupBy("mac", "began").agg(F.max("last").alias("ended"), F.count("case_id").alias("sites"))
    return at_site.join(searches, ["mac", "began"]).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("first") == F.col("began")).alias("started"),
        F.count_if(F.col("last") == F.col("ended")).alias("ended"), F.count_if(F.col("sites") == 1).alias("only_here"))


SITE_HOUSE_SEARCHES_SQL = f"""
WITH v AS (SELECT lower(user_mac) AS mac, case_id, create_time AS t FROM st_visitor_map
           WHERE case_id IS NOT NULL AND create_time IS NOT NULL AND lower(user_mac) <> '{PLACEHOLDER_MAC}'),
g AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY mac ORDER BY t) + INTERVAL {SEARCH_PAUSE_HOURS} HOUR THEN 0 ELSE 1 END AS new FROM v),
s AS (SELECT *, sum(new) OVER (PARTITION BY mac ORDER BY t) AS search FROM g),
w AS (SELECT mac, search, min(t) AS a, max(t) AS b, count(DISTINCT case_id) AS sites FROM s GROUP BY 1, 2),
c AS (SELECT mac, search, case_id, min(t) AS first, max(t) AS last FROM s GROUP BY 1, 2, 3)
SELECT case_id, count(*) AS searches, count(*) FILTER (WHERE first = a) AS started,
       count(*) FILTER (WHERE last = b) AS ended, count(*) FILTER (WHERE sites = 1) AS only_here
FROM c JOIN w USING (mac, search) GROUP BY 1"""
