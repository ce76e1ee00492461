"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two fingerprints that differ in two bits or fewer have a half in which they differ
in at most one. So each half is indexed 32 times, every time without another of its
bits: such fingerprints then share a key, and an equality join finds them. More and
smaller parts would need no missing bit, but far more fingerprints share those by chance.

Members of a key are compared with each other only while they are few. In a crowded
key, as thousands of slightly edited copies give, every member instead names all
values that are at most one bit away. Two fingerprints name a common value exactly
when they differ in two bits or fewer, and a value is named by 65 at most, so this
finds the same links at a cost that grows with the members and not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.hashing import text_blocks, utf8
from fenceline.llm.words import LOWER, word_blocks
from fenceline.operators.components import components
from fenceline.session import checkpoint_root

SEED = 42
# Members of a key that are compared with each other; more go through common neighbours.
CROWDED = 64


def fingerprint(text: bytes, run: int = 3) -> int:
    """SimHash of the runs of ``run`` words, repeats included, joined by blanks.

    A bit is set if it is in over half the runs' XXH64 hashes. A text with fewer words
    is one run; one without words gives 0.
    """
    ones, total, last = np.zeros(64, dtype=np.int64), 0, []
    for words in word_blocks(text):
        words = last + words
        hashes = [xxhash.xxh64_intdigest(b" ".join(w), SEED) for w in zip(*(words[i:] for i in range(run)))]
        last = words[max(0, len(words) - run + 1):]
        ones += _bits(hashes)
        total += len(hashes)
    if last and not total:
        ones, total = _bits([xxhash.xxh64_intdigest(b" ".join(last), SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _bits(hashes: list[int]) -> np.ndarray:
    """How many hashes have each bit."""
    table = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(table, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _fingerprints(run: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, starts = utf8(block["text"])
            data = data.tobytes().translate(LOWER)
            values = [fingerprint(data[a:b], run) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([block["id"], pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                                             names=["id", "value"])
    return of


def close_values(values: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between distinct 64-bit ``value``s; they connect all that differ in at most two bits.

    Each link joins two such values. Pairs that are connected through others may lack
    a link of their own.
    """
    halves = (F.col("value").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("value", 32))
    keys = F.array(*[halves[i // 32].bitwiseAND(~(1 << i % 32)) + (i << 32) for i in range(64)])
    variants = values.select("value", F.explode(keys).alias("key"))
    shared = variants.groupBy("key").agg(F.count("value").alias("members")).where("members > 1")
    met = variants.join(shared, "key").checkpoint()

    few = met.where(F.col("members") <= crowded)
    pairs = (few.select("key", F.col("value").alias("a")).join(few.select("key", F.col("value").alias("b")), "key")
             .where("a < b AND bit_count(a ^ b) <= 2").select("a", "b"))
    near = F.array(F.col("value"), *[F.col("value").bitwiseXOR(F.lit((1 << i) - ((1 << 64) if i == 63 else 0)))
                                     for i in range(64)])
    stars = (met.where(F.col("members") > crowded).select("value").distinct()
             .select("value", F.explode(near).alias("neighbour"))
             .groupBy("neighbour").agg(F.min("value").alias("a"), F.collect_list("value").alias("b"))
             .where("size(b) > 1").select("a", F.explode("b").alias("b")).where("a < b"))
    return pairs.union(stars).distinct()


def simhash_duplicates(docs: DataFrame, run: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents over fingerprints that differ in at most two bits.

    One row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links lead to. Null, empty and blank texts
    have fingerprint 0, which links like any other. A row without an id gets the
    smallest id of its group, or null. Rows that repeat an id are fingerprinted each
    on their own. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_fingerprints(run), "id long, value long").checkpoint()
    # Equal fingerprints are one node.
    values = signed.groupBy("value").agg(F.min("id").alias("least")).checkpoint()
    groups = components(close_values(values.select("value")), "a", "b").toDF("value", "component")
    linked = values.join(groups, "value")
    named = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    smallest = linked.join(named, "component").select("value", "smallest")
    found = values.join(smallest, "value", "left").select("value", F.coalesce("smallest", "least").alias("component_id"))
    return signed.join(found, "value").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the whole ``documents`` table."""
    return simhash_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
