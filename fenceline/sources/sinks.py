"""Writers: catalog tables, JDBC tables, routed and staged publishing.

Parquet and catalog tables have no ``UPDATE``; a job computes the whole new
table and publishes it. Overwriting a table from a lazy plan that still reads it
is unsafe (Spark refuses it for catalog tables, and a JDBC overwrite would empty
the table before reading it), so ``sink_staged_publish`` always materialises the
new rows in a staging table first and publishes from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fenceline.sources.tables import JdbcConnection


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def sink_table_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Create or replace catalog table ``table`` with ``df``; return the table.

    The rows go to a new version folder and the table is pointed at it, so the
    write never collides with a folder left by an earlier session, a failed
    write leaves the previous rows readable, and ``df`` may read ``table``.
    """
    path = _write_version(df, table)
    _point_table(df.sparkSession, table, path, df.schema, *_layout(df.sparkSession, table))
    return df.sparkSession.table(table)


def sink_jdbc_overwrite(df: DataFrame, conn: JdbcConnection, table: str,
                        truncate: bool = False) -> None:
    """Replace database table ``table`` with ``df``.

    User, password, driver and character encoding come from ``conn``. With
    ``truncate`` the table is emptied and kept (its DDL and grants survive)
    instead of dropped and recreated.
    """
    (df.write.mode("overwrite").option("truncate", str(truncate).lower())
       .jdbc(conn.url, table, properties=conn.properties()))


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    return spark.read.jdbc(conn.url, table, properties=conn.properties())


def sink_routed(df: DataFrame, table: str, conn: JdbcConnection | None = None) -> DataFrame:
    """Write to database table ``table`` when ``conn`` is given, else to the catalog.

    Either way the target is replaced, and the rows read back from where they
    were written are returned.
    """
    if conn is not None:
        sink_jdbc_overwrite(df, conn, table)
        return read_jdbc_table(_session(df), conn, table)
    return sink_table_overwrite(df, table)


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _version_path(spark: SparkSession, target: str) -> str:
    """A fresh folder, beside the warehouse's tables, for one published version."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{target.replace('.', '/')}__versions/v_{uuid.uuid4().hex[:16]}"


def _layout(spark: SparkSession, table: str) -> tuple[str, list[str]]:
    """Format and partition columns of an existing table; Parquet and none for a new one."""
    if not _table_exists(spark, table):
        return "parquet", []
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return details.get("Provider", "parquet").lower(), [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _write_version(df: DataFrame, target: str) -> str:
    """Write ``df`` as a new version of ``target``, in its format and partitions; return the folder."""
    kind, parts = _layout(df.sparkSession, target)
    path = _version_path(df.sparkSession, target)
    df.write.mode("errorifexists").format(kind).partitionBy(*[p for p in parts if p in df.columns]).save(path)
    return path


def _point_table(spark: SparkSession, table: str, path: str, schema, kind: str, parts: list[str]) -> None:
    """Make catalog table ``table`` read the folder ``path``, written as ``kind`` by ``parts``.

    A table without partitions and with the same columns and format is re-pointed by
    one metadata change. Any other table is renamed, created anew and, if that
    fails, renamed back. A managed table replaced in this way stays in the catalog
    as ``<table>__replaced_<id>``, since dropping it would delete its files.
    """
    parts = [p for p in parts if p in schema.names]
    aside = None
    if _table_exists(spark, table):
        current = [(f.name, f.dataType) for f in spark.table(table).schema.fields]
        if not parts and _layout(spark, table) == (kind, []) and current == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        external = spark.catalog.getTable(table).tableType == "EXTERNAL"
        aside = f"{table}__replaced_{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
    try:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {kind} {by} LOCATION '{path}'")
        if parts:
            spark.catalog.recoverPartitions(table)
    except Exception:
        if aside:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"ALTER TABLE {aside} RENAME TO {table}")
        raise
    if aside and external:
        spark.sql(f"DROP TABLE {aside}")


def sink_staged_publish(df: DataFrame, target: str, staging: str,
                        conn: JdbcConnection | None = None,
                        staging_only: tuple[str, ...] = ()) -> DataFrame:
    """Land ``df`` in ``staging``, then publish it over ``target``; return the target.

    ``df`` may read ``target`` itself: it is evaluated once, into a new version
    folder, before the target is touched. In the catalog the staging table is
    then pointed at that folder, and the target after it, each with one
    metadata change: a failed write leaves both tables as they were, readers
    never see a partial table, and the rows are written once. The staging table
    is kept; earlier version folders are left for the caller's retention policy.
    Over JDBC the rows are written to the staging table, then the target is
    truncated and refilled from it, keeping its DDL; that step is not atomic,
    but the staging table still holds the rows to rerun it.

    ``staging_only`` names audit columns (such as a changed-row flag) that are
    kept in the staging table but not published, so a caller can report on the
    staged rows without evaluating ``df`` a second time.
    """
    spark = _session(df)
    if conn is not None:
        sink_jdbc_overwrite(df, conn, staging)
        staged = read_jdbc_table(spark, conn, staging).drop(*staging_only)
        sink_jdbc_overwrite(staged, conn, target, truncate=True)
        return read_jdbc_table(spark, conn, target)

    layout = _layout(spark, target)
    path = _write_version(df, target)
    _point_table(spark, staging, path, df.schema, *layout)
    _point_table(spark, target, path, df.drop(*staging_only).schema, *layout)
    return spark.table(target)
