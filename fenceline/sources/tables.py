"""Readers: Parquet folders, catalog tables, merged-schema Parquet and JDBC.

Every job takes a *source*: either a folder holding one ``<table>.parquet`` per
table, or ``catalog:<database>`` to read catalog tables of that database (or
``catalog:`` for the current one). Only the columns a job selects are read:
Parquet scans prune columns and push filters down on their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``table`` from a Parquet folder or from the catalog."""
    if source.startswith(CATALOG_PREFIX):
        db = source[len(CATALOG_PREFIX):]
        return spark.table(f"{db}.{table}" if db else table)
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def scan_table(spark: SparkSession, db: str | None, table: str, cols: list[str]) -> DataFrame:
    """Chosen columns of a catalog table, optionally in database ``db``."""
    name = f"{db}.{table}" if db else table
    return spark.table(name).select(*cols)


def scan_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files whose schemas differ, read as one table with the union of columns.

    Columns are matched by name; a column a file lacks reads as null for that
    file's rows.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


@dataclass(frozen=True)
class JdbcConnection:
    """A relational database: URL, credentials and driver class."""

    url: str
    user: str
    password: str
    driver: str | None = None
    encoding: str = "utf-8"
    extra: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {"user": self.user, "password": self.password,
                 "characterEncoding": self.encoding, **self.extra}
        if self.driver:
            props["driver"] = self.driver
        return props


@dataclass(frozen=True)
class RangePartition:
    """Split a JDBC read into ``num_partitions`` ranges of ``column``.

    The bounds only set the stride: rows below ``lower`` or above ``upper`` land in
    the first or last range, so nothing is lost or repeated at range edges.
    """

    column: str
    lower: int
    upper: int
    num_partitions: int


def scan_jdbc_query(spark: SparkSession, conn: JdbcConnection, query: str,
                    partition: RangePartition | None = None) -> DataFrame:
    """Read the rows of ``query`` (a SELECT) through JDBC as a pruning subquery.

    Without ``partition`` the read is one task; with it, Spark issues one range
    query per partition in parallel.
    """
    table = f"({query}) fenceline_q"
    props = conn.properties()
    if partition is None:
        return spark.read.jdbc(conn.url, table, properties=props)
    return spark.read.jdbc(conn.url, table, column=partition.column,
                           lowerBound=partition.lower, upperBound=partition.upper,
                           numPartitions=partition.num_partitions, properties=props)
