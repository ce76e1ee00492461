"""Building blocks shared by the jobs: fence sets and point lookups by table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import fences as fence_ops
from fenceline.operators import nearest, spatial
from fenceline.operators.enrich import typed_area_key
from fenceline.sources.tables import load

VISIT_COLUMNS = ["type", "user_mac", "longitude", "latitude", "case_id", "city", "create_time"]
DEVICE_COLUMNS = ["mac", "type"]
PLACEHOLDER_MAC = "02:00:00:00:00:00"


def plate_fences(spark: SparkSession, source: str) -> DataFrame:
    """One fence row per plate of ``base_plate_coordinates``, key ``plate_id`` (int)."""
    return fence_ops.plate_fences(load(spark, source, "base_plate_coordinates"))


def cycle_fences(spark: SparkSession, source: str) -> DataFrame:
    """One fence row per consume-cycle name (compared exactly), key ``name``."""
    return fence_ops.cycle_fences(load(spark, source, "base_consume_cycle_coordinates"))


def locate_plate(df: DataFrame, fences: DataFrame, lng: str, lat: str,
                 out: str = "plate_id", **kw) -> DataFrame:
    """Add ``out``: the smallest plate containing (lng, lat), 0 when invalid or in none."""
    pts = with_point(df, lng, lat, "_px", "_py")
    located = spatial.locate_area(pts, fences, "_px", "_py", out="_plate", sentinel=0, **kw)
    return located.withColumn(out, typed_area_key("_plate", "int")).drop("_px", "_py", "_plate")


def nearest_cycle(df: DataFrame, fences: DataFrame, lng: str, lat: str,
                  out: str = "consume_cycle", score_out: str | None = None,
                  d2_out: str | None = None, **kw) -> DataFrame:
    """Add ``out``: the cycle whose circle holds the point, else the nearest centre; '' when invalid."""
    pts = with_point(df, lng, lat, "_px", "_py")
    tagged = nearest.nearest_area(pts, fences, "_px", "_py", out=out, sentinel="",
                                  score_out=score_out, d2_out=d2_out, **kw)
    return tagged.drop("_px", "_py")


def lower_mac(col: str) -> F.Column:
    """Device address compared without case."""
    return F.lower(F.col(col))


def visit_plates(spark: SparkSession, source: str, fences: DataFrame | None = None,
                 **kw) -> DataFrame:
    """``st_visitor_map`` with ``plate_id`` recomputed (the stored value is ignored)."""
    visits = load(spark, source, "st_visitor_map").select(*VISIT_COLUMNS)
    fences = plate_fences(spark, source) if fences is None else fences
    return locate_plate(visits, fences, "longitude", "latitude", "plate_id", **kw)


def home_plates(spark: SparkSession, source: str, fences: DataFrame | None = None,
                **kw) -> DataFrame:
    """``td_home_geospatial_new`` rows with the plate holding the home point."""
    homes = load(spark, source, "td_home_geospatial_new")
    fences = plate_fences(spark, source) if fences is None else fences
    return locate_plate(homes.select("mac", "home_longitude", "home_latitude", "type"),
                        fences, "home_longitude", "home_latitude", "plate_id", **kw)


def work_plates(spark: SparkSession, source: str, table: str = "td_work_geospatial_new",
                fences: DataFrame | None = None, **kw) -> DataFrame:
    """Work-position rows of ``table`` with the plate holding the work point."""
    works = load(spark, source, table)
    fences = plate_fences(spark, source) if fences is None else fences
    return locate_plate(works.select("mac", "work_longitude", "work_latitude", "type"),
                        fences, "work_longitude", "work_latitude", "plate_id", **kw)


def plate_hierarchy_rows(spark: SparkSession, source: str) -> DataFrame:
    """Plate to district with names; plates whose district is unknown drop out."""
    plates = load(spark, source, "base_plate").select("plate_id", "plate_name", "district_id")
    districts = load(spark, source, "base_district").select("district_id", "district_name")
    return plates.join(districts, "district_id", "inner") \
                 .select("plate_id", "plate_name", "district_id", "district_name")


def plate_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Each ``base_plate`` row whose district is known, with the district's name (inner join)."""
    return plate_hierarchy_rows(spark, source)


PLATE_HIERARCHY_SQL = """
SELECT b.plate_id, b.plate_name, b.district_id, d.district_name
FROM base_plate b JOIN base_district d ON b.district_id = d.district_id"""
