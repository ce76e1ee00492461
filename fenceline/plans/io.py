"""I/O jobs: routed writes and merged-schema reads of the device and visit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fenceline.sources.sinks import sink_routed
from fenceline.sources.tables import JdbcConnection, load, scan_merged_schema

ROUTED_TABLE = "td_geo_info_routed"


def routed_sink(spark: SparkSession, source: str, conn: JdbcConnection | None = None,
                table: str = ROUTED_TABLE) -> DataFrame:
    """Write ``td_geo_info_final``'s rows to a database table when ``conn`` is given, else the catalog.

    The chosen target is replaced; the rows read back from it are returned.
    """
    rows = load(spark, source, "td_geo_info_final").select(
        "mac", "work_longitude", "work_latitude", "type")
    return sink_routed(rows, table, conn)


ROUTED_SINK_SQL = "SELECT mac, work_longitude, work_latitude, type FROM td_geo_info_final"


def merged_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit files whose schemas differ, read as one table with the union of their columns."""
    return scan_merged_schema(spark, folder).select(
        "type", "user_mac", "longitude", "latitude", "case_id", "city", "create_time", "plate_id")
