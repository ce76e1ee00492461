"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingle hashes gives two signature values, its minimum and
its maximum, so a signature needs half the hash evaluations. Bands of the
signature put similar documents into common buckets. All members of a bucket are
first compared with the bucket's smallest document; that links nearly all copies
without forming pairs. Only buckets that still hold several components are then
compared member by member, in tiles of bounded size, inside tasks that return
nothing but confirmed links. So no candidate is dropped, whatever a bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.hashing import mix, shingles, text_blocks, word_hashes
from fenceline.llm.slots import may_occur, used_slots
from fenceline.operators.components import components
from fenceline.session import checkpoint_root

PERMUTATIONS = 80
# 32 bands of 5 of the 160 values: a pair at similarity 0.8 shares none with probability 3e-6.
BAND_VALUES = 5
# Members of a bucket compared in one tile.
TILE = 512
# Bytes of text hashed at a time; the arrays for it take many times as much.
BLOCK = 1 << 18
_RANDOM = np.random.default_rng(11)
FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def min_max_signature(hashes: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the hashes under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(hashes), 512):
        permuted = hashes[at:at + 512, None] * FACTORS + SHIFTS
        low, high = np.minimum(low, permuted.min(0)), np.maximum(high, permuted.max(0))
    return np.stack([low, high], axis=1).ravel()


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band; equal bands at different places differ."""
    bands = signature.reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(3) + bands[:, i])
    return keys.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK):
            hashes, starts = word_hashes(block["text"])
            sets = [shingles(hashes[a:b], words) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([
                block["id"], block["digest"], pa.array(map(len, sets), pa.int64()),
                pa.array([band_keys(min_max_signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["id", "digest", "n_shingles", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK):
            hashes, starts = word_hashes(block["text"])
            sets = [shingles(hashes[a:b], words).view(np.int64) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([block["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
    return run


def _tile_links(percent: int):
    """Links between members of different components in one tile."""
    def run(tile: pa.Table) -> pa.Table:
        shingle = tile["shingles"].combine_chunks()
        sizes, component = pc.list_value_length(shingle).to_numpy(), tile["component"].to_numpy()
        _, column, count = np.unique(shingle.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        # Only shingles that several members hold add to an intersection.
        shared = np.flatnonzero(count > 1)
        place = np.full(len(count), -1)
        place[shared] = np.arange(len(shared))
        column = place[column]
        common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
        for at in range(0, len(shared), 1024):
            inside = (column >= at) & (column < at + 1024)
            block = np.zeros((len(sizes), min(1024, len(shared) - at)), dtype=np.float32)
            block[row[inside], column[inside] - at] = 1
            common += block @ block.T
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (component[:, None] < component)
        a, b = np.nonzero(linked)
        # One link joins two components; more between the same two say nothing new.
        return pa.table({"a": component[a], "b": component[b]}).group_by(["a", "b"]).aggregate([])
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are ``percent`` % alike.

    Returns for each row the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the row's own id). A text
    with fewer words has its whole word sequence as one shingle; a null, empty or
    blank text has none and is linked with nothing. Rows that repeat an id count
    as one node. A row without an id can't be named by a link: it keeps a null
    ``component_id`` and is kept. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text").mapInArrow(
        _signatures(words), "id long, digest binary, n_shingles long, bands array<long>").checkpoint()
    # Equal texts are one node, named by their smallest id.
    nodes = (signed.where("id IS NOT NULL AND n_shingles > 0").groupBy("digest")
             .agg(F.min("id").alias("node"), F.any_value("bands").alias("bands")))
    members = nodes.select("node", F.explode("bands").alias("bucket")).checkpoint()
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"),
                                         F.count("node").alias("size")).where("hub < last")
    crowded = members.join(hubs.drop("last"), "bucket").checkpoint()

    # Full sets of the candidates only.
    sets = (texts.where("id IS NOT NULL").where(may_occur(used_slots(crowded, "node"), "id"))
            .mapInArrow(_sets(words), "id long, shingles array<long>").checkpoint())
    pairs = crowded.where("node > hub").select("node", "hub").distinct()
    both = (pairs.join(sets.toDF("node", "x"), "node").join(sets.toDF("hub", "y"), "hub")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    links = both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common")))
    first = components(links.select("node", "hub"), "node", "hub")

    # Buckets in which the hub didn't join everyone: compare members of different components.
    placed = (crowded.join(first, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("hub"))
    open_buckets = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                    .where("x < y").select("bucket"))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    other = F.explode(F.sequence(F.lit(0), tiles - 1))
    tiled = (placed.join(open_buckets, "bucket").withColumn("own", own).withColumn("other", other)
             .select("node", "component", "bucket", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))
    found = (tiled.join(sets.withColumnRenamed("id", "node"), "node")
             .groupBy("bucket", "i", "j").applyInArrow(_tile_links(percent), "a long, b long"))
    second = components(found, "a", "b").toDF("component", "merged")
    merged = (first.join(second, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
              .union(second.join(first.select("component").distinct(), "component", "left_anti")))

    by_text = (nodes.select("digest", "node").join(merged, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("component")))
    return (signed.drop("bands").join(by_text, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Rows are told apart by a hash of id and text, so groups are also found among rows
    without an id or with the same one. The row with the smallest hash stays. Texts
    without a word are no duplicates of each other and all stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col)).alias("key"),
                       F.col(text_col).alias("text"))
    found = (near_duplicates(rows, words, percent, "key").where("n_shingles > 0").groupBy("key")
             .agg(F.first("kept").alias("kept"), F.count("key").alias("copies"))
             .where("NOT kept OR copies > 1").checkpoint())
    has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    rows = rows.withColumn("suspect", F.coalesce(has_word & may_occur(used_slots(found, "key"), "key"), F.lit(False)))
    # Equal keys are equal texts here; one of them stays.
    suspects = rows.where("suspect").join(found.where("NOT kept"), "key", "left_anti").dropDuplicates(["key"])
    return rows.where("NOT suspect").select("row").union(suspects.select("row")).select("row.*")


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"), words=4)
