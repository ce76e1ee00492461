"""Housing prices by district, free of changes in the mix of homes sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.plans import projects as P


def price_index(deals: DataFrame) -> DataFrame:
    """Monthly index of each ``district_id``, 100 in its first month with a usable deal.

    Homes of one plate and room type are one kind. From one month to the next the index
    follows only kinds sold in both, weighted by the area sold in both; without any it
    stays. Months without deals are skipped. Deals need a plate, a district, a date, and
    a finite area and price above 0. A kind has one row a month after the first
    aggregate, so no window grows with the number of deals.
    """
    usable = [F.col(c).isNotNull() for c in ("plate_id", "district_id", "deal_date")]
    usable += [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("deal_area", "deal_price")]
    for condition in usable:
        deals = deals.where(condition)
    kind = ["district_id", "plate_id", "room"]
    sold = (deals.withColumn("room", F.trim("room_type")).groupBy(*kind, F.trunc("deal_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("deals"), F.sum("deal_area").alias("area"), F.sum("deal_price").alias("price")))
    of_kind, of_district = [Window.partitionBy(*keys).orderBy("month") for keys in (kind, ["district_id"])]
    earlier = F.struct("month", "area", (F.col("price") / F.col("area")).alias("unit_price"))
    months = (sold.select("district_id", "month").distinct()
              .withColumn("previous", F.lag("month").over(of_district)))
    pairs = sold.withColumn("earlier", F.lag(earlier).over(of_kind)).join(months, ["district_id", "month"])
    matched = F.coalesce(F.col("earlier.month") == F.col("previous"), F.lit(False))
    weight = F.when(matched, F.col("area") + F.col("earlier.area"))
    steps = pairs.groupBy("district_id", "month").agg(
        F.sum("deals").alias("deals"), F.count_if(matched).alias("matched_kinds"),
        F.sum(weight * F.col("price") / F.col("area")).alias("now"),
        F.sum(weight * F.col("earlier.unit_price")).alias("before"))
    growth = F.sum(F.coalesce(F.ln(F.col("now") / F.col("before")), F.lit(0.0))).over(of_district)
    return steps.select("district_id", "month", "deals", "matched_kinds", (100 * F.exp(growth)).alias("price_index"))


def district_price_index(spark: SparkSession, source: str) -> DataFrame:
    """The price index of all districts, from deals with the plates that the cascade gives them."""
    return price_index(P.cascaded_from_source(spark, source, "bl_deal_info"))


DISTRICT_PRICE_INDEX_SQL = P.cascade_sql("bl_deal_info").replace("WITH ", "WITH cascaded AS (WITH ", 1) + """),
k AS (SELECT district_id AS d, plate_id AS p, trim(room_type) AS r, CAST(date_trunc('month', deal_date) AS DATE) AS m,
             count(*) AS n, sum(deal_area) AS area, sum(deal_price) / sum(deal_area) AS price
      FROM cascaded WHERE plate_id IS NOT NULL AND district_id IS NOT NULL AND deal_date IS NOT NULL
        AND deal_area > 0 AND isfinite(deal_area) AND deal_price > 0 AND isfinite(deal_price) GROUP BY 1, 2, 3, 4),
t AS (SELECT d, m, sum(n) AS deals, lag(m) OVER (PARTITION BY d ORDER BY m) AS before FROM k GROUP BY 1, 2),
g AS (SELECT t.d, t.m, count(*) AS kinds, sum((a.area + b.area) * b.price) / sum((a.area + b.area) * a.price) AS growth
      FROM t JOIN k a ON a.d = t.d AND a.m = t.before
             JOIN k b ON b.d = t.d AND b.m = t.m AND b.p = a.p AND b.r IS NOT DISTINCT FROM a.r GROUP BY 1, 2)
SELECT d AS district_id, m AS month, CAST(deals AS BIGINT) AS deals, coalesce(kinds, 0) AS matched_kinds,
       100 * product(coalesce(growth, 1)) OVER (PARTITION BY d ORDER BY m) AS price_index
FROM t LEFT JOIN g USING (d, m)"""
