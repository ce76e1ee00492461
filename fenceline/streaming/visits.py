"""Structured Streaming versions of the visit jobs.

Visits are read as a file stream; the plate lookup is a stream-static join
against the broadcast fence index, so each micro-batch is located with no
shuffle. Progress lives in a checkpoint folder under the cluster's shared
checkpoint root (``spark.checkpoint.dir``): a restarted query resumes from its
last committed batch, and the file sink and the state store make each row count
exactly once. Each run processes what is available and stops
(``availableNow``); schedule it, or pass another trigger, to keep it running.

No watermark is set: late visits (up to a week here, or years) update their own
day, and nothing is dropped for lateness. The state kept is one count per
(plate, day), which grows with the calendar, not with the number of visits.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.plans import reference_sql as R
from fenceline.plans.common import VISIT_COLUMNS, locate_plate, plate_fences
from fenceline.session import checkpoint_root
from fenceline.sources.tables import CATALOG_PREFIX, load

VISIT_TABLE = "st_visitor_map"


def stream_table(spark: SparkSession, source: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``table`` of ``source`` as a stream (catalog table or Parquet files)."""
    if source.startswith(CATALOG_PREFIX):
        db = source[len(CATALOG_PREFIX):]
        return spark.readStream.table(f"{db}.{table}" if db else table)
    root = source.rstrip("/")
    schema = load(spark, source, table).schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file source takes a pattern or a folder; this pattern fits the table's own name only.
    return reader.parquet(f"{root}/{table}.parque[t]")


def _state_folder(spark: SparkSession, job: str, source: str, folder: str | None) -> str:
    if folder:
        return folder.rstrip("/")
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{digest}"


def _register(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Point catalog table ``table`` at ``path`` (creating it on first use) and read it."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def visitor_plates_stream(spark: SparkSession, source: str, folder: str | None = None,
                          trigger: dict | None = None,
                          table: str = "st_plate_visit_stream") -> DataFrame:
    """Tag streamed visits with their plate and append them to a plate-visit table.

    The table's data is the Parquet folder ``<folder>/table`` written by the
    file sink (only committed batches are visible) and is registered in the
    catalog as ``table``; ``<folder>/checkpoint`` holds progress. Returns the
    table read back.
    """
    base = _state_folder(spark, "visitor_plates_stream", source, folder)
    visits = stream_table(spark, source, VISIT_TABLE).select(*VISIT_COLUMNS)
    located = locate_plate(visits, plate_fences(spark, source), "longitude", "latitude", "plate_id")
    query = (located.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", f"{base}/checkpoint")
                    .trigger(**(trigger or {"availableNow": True}))
                    .start(f"{base}/table"))
    query.awaitTermination()
    return _register(spark, table, f"{base}/table")


def plate_visit_counts_stream(spark: SparkSession, source: str, folder: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Running visit counts per (plate, day) over streamed visits, late ones included.

    Counts are kept in the streaming state store; after each micro-batch the
    complete, bounded count table is written as a version of its own under
    ``<folder>/table``, so readers of the last one are never disturbed. A replayed
    batch writes its own version again. Returns the newest version.
    """
    base = _state_folder(spark, "plate_visit_counts_stream", source, folder)
    visits = stream_table(spark, source, VISIT_TABLE).select(*VISIT_COLUMNS)
    located = locate_plate(visits, plate_fences(spark, source), "longitude", "latitude", "plate_id")
    counts = (located.where((F.col("plate_id") != 0) & F.col("create_time").isNotNull())
                     .groupBy("plate_id", F.to_date("create_time").alias("visit_date"))
                     .agg(F.count(F.lit(1)).alias("visits")))
    out = f"{base}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
                   .option("checkpointLocation", f"{base}/checkpoint")
                   .trigger(**(trigger or {"availableNow": True}))
                   .start())
    query.awaitTermination()
    versions = spark.read.parquet(out)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


PLATE_VISIT_COUNTS_STREAM_SQL = ("WITH " + R.PLATE_FENCE_CTES + ","
                                 + R.located_plates("st_visitor_map", "longitude", "latitude", "loc") + """
SELECT plate AS plate_id, CAST(create_time AS DATE) AS visit_date, count(*) AS visits
FROM loc WHERE plate <> 0 AND create_time IS NOT NULL GROUP BY 1, 2""")
