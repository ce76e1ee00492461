"""Project jobs: locate projects in plates, backfill them, cascade into the facts.

The job runs in four steps over tables of one database (``catalog:<db>`` or a
JDBC connection for the projects):

1. ``stage_project_plates`` locates every project (id, plate_id, lng, lat) and
   overwrites staging table ``bl_project_info_spark_tmp``, which is kept.
2. ``backfill_projects`` fills plate and district fields of projects missing
   ``plate_id`` or ``plate_name`` from the staged plate, through the plate to
   district hierarchy; the result is published over ``bl_project_info``.
3. ``cascade_facts`` copies the four fields from the published projects into
   ``bl_deal_info``, ``bl_marketable_info`` and ``bl_supply_info`` rows missing
   any of them; each is published over its table.
4. ``refresh_project_plates`` runs all of it and reports changed rows.

Every publish goes through ``sink_staged_publish``: the new table is computed in
full by Spark, landed in a staging table, then swapped in, so a job reading a
table to compute its own replacement never empties it, and a failed step
leaves the tables published before it intact. Each step is idempotent: run
again on its own output it changes nothing.

The pure functions (``located_projects``, ``resolved_plates``,
``backfilled_projects``, ``cascaded_facts``) are also used by the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.operators import enrich
from fenceline.operators.fences import plate_fences as build_plate_fences
from fenceline.plans.common import locate_plate
from fenceline.sources.sinks import sink_jdbc_overwrite, sink_staged_publish, sink_table_overwrite
from fenceline.sources.tables import JdbcConnection, RangePartition, load, scan_jdbc_query, scan_table

PROJECT_TABLE = "bl_project_info"
STAGING_TABLE = "bl_project_info_spark_tmp"
FACT_TABLES = ("bl_deal_info", "bl_marketable_info", "bl_supply_info")
PLATE_FIELDS = ["plate_id", "plate_name", "district_id", "district_name"]
PROJECT_COLUMNS = ["id", "source_project_id", "project_name", "lng", "lat", *PLATE_FIELDS]
STAGED_COLUMNS = ["id", "plate_id", "lng", "lat"]
PROJECT_QUERY = "SELECT id, plate_id, lng, lat FROM bl_project_info"


def _qualified(db: str | None, table: str) -> str:
    return f"{db}.{table}" if db else table


def _catalog(db: str | None) -> str:
    return f"catalog:{db or ''}"


# ---------------------------------------------------------------- pure steps

def located_projects(projects: DataFrame, fences: DataFrame) -> DataFrame:
    """``id, plate_id, lng, lat``: the smallest plate holding each project, 0 if none."""
    rows = projects.select("id", "lng", "lat")
    return locate_plate(rows, fences, "lng", "lat", "plate_id").select(*STAGED_COLUMNS)


def resolved_plates(plates: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per plate with a known district: the row with the smallest ``district_id``."""
    hier = enrich.resolve_hierarchy(plates.select("plate_id", "plate_name", "district_id"),
                                    [(districts.select("district_id", "district_name"), "district_id")])
    return enrich.one_per_key(hier, "plate_id", ["district_id"],
                              ["plate_name", "district_id", "district_name"])


def backfilled_projects(projects: DataFrame, located: DataFrame, resolved: DataFrame,
                        changed_col: str | None = None) -> DataFrame:
    """Projects missing ``plate_id`` or ``plate_name`` take all four fields of their located plate.

    Only projects whose located plate resolves to a known district change; the
    stored ``plate_id`` is ignored by the lookup. Row count and columns are kept.
    """
    source = (located.select("id", F.col("plate_id").cast("int").alias("plate_id"))
                     .join(resolved, "plate_id", "inner")
                     .select("id", *PLATE_FIELDS))
    return enrich.backfill_join(projects, source, "id", PLATE_FIELDS, ["plate_id", "plate_name"],
                                changed_col=changed_col)


def cascaded_facts(facts: DataFrame, projects: DataFrame, changed_col: str | None = None) -> DataFrame:
    """Fact rows missing any of the four fields take them from their project.

    The project is the one with an equal, non-null ``source_project_id``; of
    several, the smallest ``id``. Its values are copied as they are, nulls
    included.
    """
    return enrich.backfill_join(facts, projects.select("id", "source_project_id", *PLATE_FIELDS),
                                "source_project_id", PLATE_FIELDS, PLATE_FIELDS, tiebreak=["id"],
                                changed_col=changed_col)


def backfilled_from_source(spark: SparkSession, source: str) -> DataFrame:
    """The backfilled projects computed straight from the raw tables of ``source``."""
    projects = load(spark, source, PROJECT_TABLE)
    fences = build_plate_fences(load(spark, source, "base_plate_coordinates"))
    resolved = resolved_plates(load(spark, source, "base_plate"), load(spark, source, "base_district"))
    return backfilled_projects(projects, located_projects(projects, fences), resolved)


def cascaded_from_source(spark: SparkSession, source: str, table: str,
                         changed_col: str | None = None) -> DataFrame:
    """The cascaded rows of fact ``table`` computed straight from the raw tables of ``source``."""
    return cascaded_facts(load(spark, source, table), backfilled_from_source(spark, source), changed_col)


# ---------------------------------------------------------------- jobs

def read_projects(spark: SparkSession, db: str | None = None, conn: JdbcConnection | None = None,
                  partition: RangePartition | None = None) -> DataFrame:
    """``id, plate_id, lng, lat`` of every project, from the database when ``conn`` is given."""
    if conn is not None:
        return scan_jdbc_query(spark, conn, PROJECT_QUERY, partition)
    return scan_table(spark, db, PROJECT_TABLE, STAGED_COLUMNS)


def stage_project_plates(spark: SparkSession, db: str | None = None,
                         conn: JdbcConnection | None = None, staging: str = STAGING_TABLE,
                         partition: RangePartition | None = None) -> DataFrame:
    """Locate every project and overwrite ``staging`` with ``id, plate_id, lng, lat``.

    Fences come from the catalog; projects from the database when ``conn`` is
    given (read as a pruning subquery, split by ``partition`` if given). The
    staging table is kept after the run; the staged rows are returned.
    """
    fences = build_plate_fences(load(spark, _catalog(db), "base_plate_coordinates"))
    staged = located_projects(read_projects(spark, db, conn, partition), fences)
    if conn is not None:
        sink_jdbc_overwrite(staged, conn, staging)
        return spark.read.jdbc(conn.url, staging, properties=conn.properties())
    return sink_table_overwrite(staged, _qualified(db, staging))


def _publish_counting_changes(df: DataFrame, db: str | None, table: str) -> tuple[DataFrame, int]:
    """Publish ``df`` (which carries a ``_changed`` flag) through staging; count flagged rows.

    The flag stays in the staging table only, so the count is read from the
    staged rows rather than by evaluating the job a second time.
    """
    staging = _qualified(db, f"{table}__staging")
    published = sink_staged_publish(df, _qualified(db, table), staging, staging_only=("_changed",))
    spark = df.sparkSession
    changed = spark.table(staging).agg(F.count(F.when(F.col("_changed"), 1)).alias("n")).first()["n"]
    return published, changed


def backfill_projects(spark: SparkSession, db: str | None = None,
                      staging: str = STAGING_TABLE) -> tuple[DataFrame, int]:
    """Stage located plates, backfill ``bl_project_info`` from them and publish it.

    Returns the published table and the number of rows changed.
    """
    located = stage_project_plates(spark, db, staging=staging)
    projects = load(spark, _catalog(db), PROJECT_TABLE)
    resolved = resolved_plates(load(spark, _catalog(db), "base_plate"),
                               load(spark, _catalog(db), "base_district"))
    new = backfilled_projects(projects, located, resolved, changed_col="_changed")
    return _publish_counting_changes(new, db, PROJECT_TABLE)


def cascade_facts(spark: SparkSession, table: str, db: str | None = None) -> tuple[DataFrame, int]:
    """Cascade plate fields from the published projects into fact ``table`` and publish it.

    Returns the published table and the number of rows changed.
    """
    projects = spark.table(_qualified(db, PROJECT_TABLE))
    facts = load(spark, _catalog(db), table)
    new = cascaded_facts(facts, projects, changed_col="_changed")
    return _publish_counting_changes(new, db, table)


def refresh_project_plates(spark: SparkSession, db: str | None = None) -> DataFrame:
    """The whole project job; one report row per published table.

    Columns: ``table_name``, ``row_count`` (rows after publishing) and
    ``changed_rows``. Projects are published before any cascade; each cascade
    reads the published projects.
    """
    report = []
    published, changed = backfill_projects(spark, db)
    report.append((PROJECT_TABLE, published.count(), changed))
    for table in FACT_TABLES:
        published, changed = cascade_facts(spark, table, db)
        report.append((table, published.count(), changed))
    return spark.createDataFrame(report, "table_name string, row_count bigint, changed_rows bigint")


# ---------------------------------------------------------------- reference SQL

def _backfilled_ctes() -> str:
    from fenceline.plans import reference_sql as R
    return (R.PLATE_FENCE_CTES + ","
            + R.located_plates("bl_project_info", "lng", "lat", "loc") + """,
hier AS (SELECT b.plate_id, b.plate_name, b.district_id, d.district_name
         FROM base_plate b JOIN base_district d ON b.district_id = d.district_id),
res AS (SELECT h.* FROM hier h
        JOIN (SELECT plate_id, min(district_id) AS district_id FROM hier GROUP BY plate_id) m
        ON h.plate_id = m.plate_id AND h.district_id = m.district_id),
bf AS (
  SELECT loc.id, loc.source_project_id, loc.project_name, loc.lng, loc.lat,
         CASE WHEN upd THEN r.plate_id ELSE loc.plate_id END AS plate_id,
         CASE WHEN upd THEN r.plate_name ELSE loc.plate_name END AS plate_name,
         CASE WHEN upd THEN r.district_id ELSE loc.district_id END AS district_id,
         CASE WHEN upd THEN r.district_name ELSE loc.district_name END AS district_name
  FROM (SELECT loc.*, (loc.plate_id IS NULL OR loc.plate_name IS NULL) AS elig FROM loc) loc
  LEFT JOIN res r ON loc.plate = r.plate_id,
  LATERAL (SELECT loc.elig AND r.plate_id IS NOT NULL AS upd))""")


PROJECT_PLATE_BACKFILL_SQL = "WITH " + _backfilled_ctes() + "\nSELECT * FROM bf"


def cascade_sql(table: str) -> str:
    """Reference SQL of the cascade into fact ``table`` (its columns kept in order)."""
    return "WITH " + _backfilled_ctes() + f""",
pick AS (SELECT bf.* FROM bf JOIN (SELECT source_project_id, min(id) AS id FROM bf
                                   WHERE source_project_id IS NOT NULL GROUP BY 1) m ON bf.id = m.id),
f AS (SELECT t.*, (t.plate_id IS NULL OR t.plate_name IS NULL OR t.district_id IS NULL
                   OR t.district_name IS NULL) AS elig FROM {table} t),
j AS (SELECT f.*, p.id AS p_id, p.plate_id AS n_plate_id, p.plate_name AS n_plate_name,
             p.district_id AS n_district_id, p.district_name AS n_district_name
      FROM f LEFT JOIN pick p ON f.source_project_id = p.source_project_id)
SELECT * EXCLUDE (elig, p_id, n_plate_id, n_plate_name, n_district_id, n_district_name) REPLACE (
  CASE WHEN elig AND p_id IS NOT NULL THEN n_plate_id ELSE plate_id END AS plate_id,
  CASE WHEN elig AND p_id IS NOT NULL THEN n_plate_name ELSE plate_name END AS plate_name,
  CASE WHEN elig AND p_id IS NOT NULL THEN n_district_id ELSE district_id END AS district_id,
  CASE WHEN elig AND p_id IS NOT NULL THEN n_district_name ELSE district_name END AS district_name)
FROM j"""


DEAL_PLATE_CASCADE_SQL = cascade_sql("bl_deal_info")
MARKETABLE_PLATE_CASCADE_SQL = cascade_sql("bl_marketable_info")
SUPPLY_PLATE_CASCADE_SQL = cascade_sql("bl_supply_info")


def _changed_facts_sql(table: str) -> str:
    """Per fact row of ``table``: whether the cascade changes it, and its null counts before and after."""
    return f"""
{table}_f AS (SELECT t.*, (t.plate_id IS NULL OR t.plate_name IS NULL OR t.district_id IS NULL
                        OR t.district_name IS NULL) AS elig FROM {table} t),
{table}_j AS (SELECT f.*, p.id AS p_id, p.plate_id AS n_plate_id, p.plate_name AS n_plate_name,
                     p.district_id AS n_district_id, p.district_name AS n_district_name
              FROM {table}_f f LEFT JOIN pick p ON f.source_project_id = p.source_project_id),
{table}_c AS (
  SELECT (elig AND p_id IS NOT NULL) AS upd,
         (plate_id IS NULL)::INT + (plate_name IS NULL)::INT + (district_id IS NULL)::INT
           + (district_name IS NULL)::INT AS nulls_before,
         CASE WHEN elig AND p_id IS NOT NULL
              THEN (n_plate_id IS NULL)::INT + (n_plate_name IS NULL)::INT + (n_district_id IS NULL)::INT
                   + (n_district_name IS NULL)::INT
              ELSE (plate_id IS NULL)::INT + (plate_name IS NULL)::INT + (district_id IS NULL)::INT
                   + (district_name IS NULL)::INT END AS nulls_after,
         elig AND p_id IS NOT NULL AND (plate_id IS DISTINCT FROM n_plate_id
           OR plate_name IS DISTINCT FROM n_plate_name OR district_id IS DISTINCT FROM n_district_id
           OR district_name IS DISTINCT FROM n_district_name) AS changed
  FROM {table}_j)"""


_PICK_CTE = """,
pick AS (SELECT bf.* FROM bf JOIN (SELECT source_project_id, min(id) AS id FROM bf
                                   WHERE source_project_id IS NOT NULL GROUP BY 1) m ON bf.id = m.id),"""

PROJECT_PLATE_REFRESH_SQL = ("WITH " + _backfilled_ctes() + _PICK_CTE
                             + ",".join(_changed_facts_sql(t) for t in FACT_TABLES) + """,
proj AS (SELECT count(*) AS row_count,
                count(*) FILTER (WHERE b.plate_id IS DISTINCT FROM o.plate_id
                                 OR b.plate_name IS DISTINCT FROM o.plate_name
                                 OR b.district_id IS DISTINCT FROM o.district_id
                                 OR b.district_name IS DISTINCT FROM o.district_name) AS changed_rows
         FROM bf b JOIN bl_project_info o ON b.id = o.id)
SELECT 'bl_project_info' AS table_name, row_count, changed_rows FROM proj
""" + "".join(f"""UNION ALL SELECT '{t}', count(*), count(*) FILTER (WHERE changed) FROM {t}_c
""" for t in FACT_TABLES))
