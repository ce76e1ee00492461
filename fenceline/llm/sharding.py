"""Shards built from fixed virtual slots and a versioned slot-to-shard map.

A record's id decides its virtual slot for good. Which shard holds a slot is
written in a small map. Balancing, growing or shrinking the shards edits that map:
the new version differs from the last only in the slots that must move.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.session import checkpoint_root, fresh_name

VIRTUAL_SLOTS = 4096


def edit_map(current: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """A map of all slots to ``shards`` shards of near equal bytes, changed as little as possible.

    Slots without a place, or on a shard that is gone, go to the lightest shard,
    large ones first. Then slots move from the heaviest to the lightest shard while
    that narrows the gap between the two.
    """
    placed = {slot: shard for slot, shard in current.items() if shard < shards}
    held = [0] * shards
    for slot, shard in placed.items():
        held[shard] += slot_bytes.get(slot, 0)
    for slot in sorted(set(range(VIRTUAL_SLOTS)) - set(placed), key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard = min(range(shards), key=held.__getitem__)
        placed[slot] = shard
        held[shard] += slot_bytes.get(slot, 0)
    while True:
        heavy, light = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[heavy] - held[light]
        fits = [s for s, shard in placed.items() if shard == heavy and 0 < slot_bytes.get(s, 0) < gap]
        if not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        placed[slot] = light
        held[heavy] -= slot_bytes[slot]
        held[light] += slot_bytes[slot]


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The newest version of the map stored under ``path`` and its number; version 0 is empty."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        return 0, {}
    rows = spark.read.parquet(path)
    version = rows.agg(F.max("version")).first()[0]
    return version, {r["virtual_slot"]: r["shard"] for r in rows.where(F.col("version") == version).collect()}


def shard_records(docs: DataFrame, shards: int, map_path: str,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every record on one of ``shards`` shards of near equal bytes.

    Reads the newest map under ``map_path``, edits it for today's bytes and stores
    it as the next version. Returns id, ``size`` (UTF-8 bytes plus one; a null text
    has no bytes), ``text_crc32`` (0 for a null text), ``shard``, ``slot`` (the row's
    place in its shard, gapless from 0), ``virtual_slot`` and ``map_version``. Rows
    that repeat an id share its virtual slot; so do rows without an id. Other
    columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(VIRTUAL_SLOTS)).cast("int").alias("virtual_slot")).checkpoint()
    # At most one row a virtual slot reaches the driver.
    used = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows")).toPandas()
    version, current = latest_map(spark, map_path)
    placed = edit_map(current, dict(zip(used["virtual_slot"].tolist(), used["bytes"].tolist())), shards)
    slots = pd.DataFrame({"virtual_slot": list(placed), "shard": list(placed.values())}).astype("int32")
    slots = slots.sort_values("virtual_slot").merge(used[["virtual_slot", "rows"]], how="left").fillna({"rows": 0})
    slots["first_slot"] = (slots.groupby("shard")["rows"].cumsum() - slots["rows"]).astype("int64")
    slots = slots.assign(version=version + 1)
    stored = spark.createDataFrame(slots[["version", "virtual_slot", "shard", "first_slot"]])
    stored.drop("first_slot").coalesce(1).write.mode("append").parquet(map_path)
    # Rows are numbered within a virtual slot, which holds a 4096th of the ids, not within a shard.
    within = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    numbered = rows.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(stored), "virtual_slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("first_slot") + F.col("at")).alias("slot"),
        "virtual_slot", F.col("version").cast("int").alias("map_version"))


def shard_report(spark: SparkSession, source: str) -> DataFrame:
    """Eight shards of near equal bytes for the whole ``documents`` table.

    The map starts anew under the shared folder; ``grown_shard`` is null because
    bytes, not ids alone, decide the shard.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    placed = shard_records(docs, 8, f"{checkpoint_root(spark)}/{fresh_name('shard_map')}")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
