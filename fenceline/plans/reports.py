"""Reports over projects and fact tables, before and after the plate backfill.

All are pure DataFrame functions of ``(spark, source)``; those "after the
cascade" compute the backfill and cascade lazily from the raw tables instead of
reading published tables, so they can run against any snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.operators.enrich import any_null
from fenceline.plans import projects as P
from fenceline.plans import reference_sql as R
from fenceline.plans.common import locate_plate, lower_mac, plate_fences, visit_plates
from fenceline.sources.tables import load


def incomplete_projects(spark: SparkSession, source: str) -> DataFrame:
    """Projects with any plate or district field null, which ones, and whether the backfill may fix them."""
    projects = load(spark, source, P.PROJECT_TABLE)
    flags = [F.col(c).isNull().alias(f"missing_{c}") for c in P.PLATE_FIELDS]
    return (projects.where(any_null(P.PLATE_FIELDS))
                    .select("id", *flags,
                            (F.col("plate_id").isNull() | F.col("plate_name").isNull())
                            .alias("backfill_eligible")))


INCOMPLETE_PROJECTS_SQL = """
SELECT id, plate_id IS NULL AS missing_plate_id, plate_name IS NULL AS missing_plate_name,
       district_id IS NULL AS missing_district_id, district_name IS NULL AS missing_district_name,
       plate_id IS NULL OR plate_name IS NULL AS backfill_eligible
FROM bl_project_info
WHERE plate_id IS NULL OR plate_name IS NULL OR district_id IS NULL OR district_name IS NULL"""


def _located(spark: SparkSession, source: str) -> DataFrame:
    """Projects with their stored plate and, as ``located_plate_id``, the plate of their position."""
    projects = load(spark, source, P.PROJECT_TABLE).select("id", "source_project_id", "plate_id", "lng", "lat")
    return locate_plate(projects, plate_fences(spark, source), "lng", "lat", out="located_plate_id")


def project_plate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Each project's stored plate against the plate its position lies in."""
    status = (F.when(F.col("located_plate_id") == 0, "unlocated")
               .when(F.col("plate_id").isNull(), "missing")
               .when(F.col("plate_id") == F.col("located_plate_id"), "match")
               .otherwise("differs"))
    return _located(spark, source).select("id", F.col("plate_id").alias("stored_plate_id"),
                                          "located_plate_id", status.alias("status"))


PROJECTS_LOCATED = "WITH " + R.PLATE_FENCE_CTES + "," + R.located_plates("bl_project_info", "lng", "lat", "loc")

PROJECT_PLATE_AUDIT_SQL = PROJECTS_LOCATED + """
SELECT id, plate_id AS stored_plate_id, plate AS located_plate_id,
       CASE WHEN plate = 0 THEN 'unlocated' WHEN plate_id IS NULL THEN 'missing'
            WHEN plate_id = plate THEN 'match' ELSE 'differs' END AS status
FROM loc"""

PROJECT_PLATE_STAGING_SQL = PROJECTS_LOCATED + "\nSELECT id, plate AS plate_id, lng, lat FROM loc"


def shared_source_projects(spark: SparkSession, source: str) -> DataFrame:
    """Source ids held by several projects: count, the project the cascade copies, located plates."""
    return (_located(spark, source).where(F.col("source_project_id").isNotNull()).groupBy("source_project_id")
                .agg(F.count(F.lit(1)).cast("int").alias("projects"),
                     F.min("id").alias("chosen_id"),
                     F.countDistinct("located_plate_id").cast("int").alias("located_plates"))
                .where(F.col("projects") >= 2))


SHARED_SOURCE_PROJECTS_SQL = PROJECTS_LOCATED + """
SELECT source_project_id, CAST(count(*) AS INTEGER) AS projects, min(id) AS chosen_id,
       CAST(count(DISTINCT plate) AS INTEGER) AS located_plates
FROM loc WHERE source_project_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _all_facts(spark: SparkSession, source: str, cols: list[str]) -> DataFrame:
    """The three fact tables as one DataFrame tagged with ``table_name``."""
    return _union([load(spark, source, t).select(F.lit(t).alias("table_name"), *cols)
                   for t in P.FACT_TABLES])


def _each_fact_table(report: DataFrame) -> DataFrame:
    """``report`` with a row of zeros for each fact table that has no rows."""
    names = report.sparkSession.createDataFrame([(t,) for t in P.FACT_TABLES], "table_name string")
    return names.join(report, "table_name", "left").fillna(0)


def orphan_facts(spark: SparkSession, source: str) -> DataFrame:
    """Per fact table: rows, rows with null source id, rows whose source id matches no project.

    The three tables are read as one union and joined once to the distinct
    project source ids, so the project side is scanned a single time.
    """
    known = (load(spark, source, P.PROJECT_TABLE).where(F.col("source_project_id").isNotNull())
             .select("source_project_id").distinct().withColumn("_known", F.lit(True)))
    facts = _all_facts(spark, source, ["source_project_id"]).join(known, "source_project_id", "left")
    return _each_fact_table(facts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("source_project_id").isNull(), 1)).alias("null_source_rows"),
        F.count(F.when(F.col("source_project_id").isNotNull() & F.col("_known").isNull(), 1))
         .alias("unmatched_rows")))


ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE source_project_id IS NULL) AS null_source_rows,
       count(*) FILTER (WHERE source_project_id IS NOT NULL AND source_project_id NOT IN
                        (SELECT source_project_id FROM bl_project_info
                         WHERE source_project_id IS NOT NULL)) AS unmatched_rows
FROM {t}""" for t in P.FACT_TABLES)


def _null_count(prefix: str = "") -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(f"{prefix}{c}").isNull().cast("int") for c in P.PLATE_FIELDS])


def fact_plate_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per fact table: rows complete before and after the cascade, and rows made worse by it.

    The three tables are cascaded as one union, so the backfilled projects are
    computed and joined once.
    """
    projects = P.backfilled_from_source(spark, source)
    facts = _all_facts(spark, source, ["source_project_id", *P.PLATE_FIELDS])
    before = facts.select("table_name", "source_project_id", *P.PLATE_FIELDS,
                          *[F.col(c).alias(f"_old_{c}") for c in P.PLATE_FIELDS])
    after = P.cascaded_facts(before, projects)
    return _each_fact_table(after.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_null_count("_old_") == 0, 1)).alias("complete_before"),
        F.count(F.when(_null_count() == 0, 1)).alias("complete_after"),
        F.count(F.when(_null_count() > _null_count("_old_"), 1)).alias("worsened_rows")))


def _after(spark: SparkSession, source: str, table: str) -> DataFrame:
    return P.cascaded_from_source(spark, source, table)


def district_project_counts(spark: SparkSession, source: str) -> DataFrame:
    """Projects per district after the backfill (null district as its own group)."""
    projects = P.backfilled_from_source(spark, source)
    return projects.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(F.when(~any_null(P.PLATE_FIELDS), 1)).alias("resolved_projects"))


DISTRICT_PROJECT_COUNTS_SQL = "WITH " + P._backfilled_ctes() + """
SELECT district_id, count(*) AS projects,
       count(*) FILTER (WHERE plate_id IS NOT NULL AND plate_name IS NOT NULL
                        AND district_id IS NOT NULL AND district_name IS NOT NULL) AS resolved_projects
FROM bf GROUP BY 1"""


def plate_deal_summary(spark: SparkSession, source: str) -> DataFrame:
    """Deals per plate after the cascade: count, priced area and total, unit price."""
    deals = _after(spark, source, "bl_deal_info").where(F.col("plate_id").isNotNull())
    priced = F.col("deal_area").isNotNull() & F.col("deal_price").isNotNull()
    agg = deals.groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.when(priced, F.col("deal_area"))).alias("priced_area"),
        F.sum(F.when(priced, F.col("deal_price"))).alias("priced_total"))
    # A plate whose priced area sums to zero has no unit price.
    return agg.withColumn("unit_price", F.try_divide("priced_total", "priced_area"))


PLATE_DEAL_SUMMARY_SQL = P.cascade_sql("bl_deal_info").replace("WITH ", "WITH cascaded AS (WITH ", 1) + """)
SELECT plate_id, count(*) AS deals,
       sum(deal_area) FILTER (WHERE deal_area IS NOT NULL AND deal_price IS NOT NULL) AS priced_area,
       sum(deal_price) FILTER (WHERE deal_area IS NOT NULL AND deal_price IS NOT NULL) AS priced_total,
       sum(deal_price) FILTER (WHERE deal_area IS NOT NULL AND deal_price IS NOT NULL)
         / sum(deal_area) FILTER (WHERE deal_area IS NOT NULL AND deal_price IS NOT NULL) AS unit_price
FROM cascaded WHERE plate_id IS NOT NULL GROUP BY 1"""


def plate_supply_monthly(spark: SparkSession, source: str) -> DataFrame:
    """New supply per plate and month after the cascade: permits, units and area."""
    supply = _after(spark, source, "bl_supply_info").where(F.col("plate_id").isNotNull())
    return supply.groupBy("plate_id", F.trunc("supply_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("permits"),
        F.sum("supply_units").cast("bigint").alias("units"),
        F.sum("supply_area").alias("area"))


PLATE_SUPPLY_MONTHLY_SQL = P.cascade_sql("bl_supply_info").replace("WITH ", "WITH cascaded AS (WITH ", 1) + """)
SELECT plate_id, CAST(date_trunc('month', supply_date) AS DATE) AS month, count(*) AS permits,
       CAST(sum(supply_units) AS BIGINT) AS units, sum(supply_area) AS area
FROM cascaded WHERE plate_id IS NOT NULL GROUP BY 1, 2"""


def district_unit_price_approx(spark: SparkSession, source: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median unit price (price / area) of priced deals per district after the cascade."""
    deals = _after(spark, source, "bl_deal_info").where(
        F.col("district_id").isNotNull() & (F.col("deal_area") > 0) & F.col("deal_price").isNotNull())
    return deals.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx(F.col("deal_price") / F.col("deal_area"), 0.5, accuracy)
         .alias("median_unit_price"))


def project_visit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per project with visits: visits, distinct visitors, visits inside the project's own plate.

    Visits are pre-aggregated per (site, device, plate) before the join, so a
    very hot sales site is combined map-side rather than shuffled row by row.
    """
    fences = plate_fences(spark, source)
    visits = visit_plates(spark, source, fences)
    per_group = (visits.where(F.col("case_id").isNotNull())
                       .groupBy(F.col("case_id").alias("id"), lower_mac("user_mac").alias("mac"),
                                F.col("plate_id").alias("visit_plate"))
                       .agg(F.count(F.lit(1)).alias("n")))
    projects = P.located_projects(load(spark, source, P.PROJECT_TABLE), fences) \
        .select("id", F.col("plate_id").alias("project_plate"))
    joined = per_group.join(projects, "id")
    own = (F.col("visit_plate") != 0) & (F.col("visit_plate") == F.col("project_plate"))
    return joined.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("visits"),
        F.countDistinct("mac").alias("visitors"),
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).cast("bigint").alias("own_plate_visits"))


PROJECT_VISIT_SUMMARY_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                             + R.located_plates("st_visitor_map", "longitude", "latitude", "v") + ","
                             + R.located_plates("bl_project_info", "lng", "lat", "p") + """
SELECT p.id, count(*) AS visits, count(DISTINCT lower(v.user_mac)) AS visitors,
       count(*) FILTER (WHERE v.plate <> 0 AND v.plate = p.plate) AS own_plate_visits
FROM v JOIN p ON v.case_id = p.id GROUP BY p.id""")


FACT_PLATE_COVERAGE_SQL = ("WITH " + P._backfilled_ctes() + P._PICK_CTE
                           + ",".join(P._changed_facts_sql(t) for t in P.FACT_TABLES) + "\n"
                           + "UNION ALL\n".join(f"""SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE nulls_before = 0) AS complete_before,
       count(*) FILTER (WHERE nulls_after = 0) AS complete_after,
       count(*) FILTER (WHERE nulls_after > nulls_before) AS worsened_rows
FROM {t}_c
""" for t in P.FACT_TABLES))
