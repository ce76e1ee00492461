"""Remove passages of at least 200 bytes that occur more than once in the corpus.

Every 200-byte string holds an anchor: the 24 bytes with the smallest hash in it.
Equal strings have their anchor at the same place, so only texts around equal
anchors can repeat each other. Where the whole surroundings of an anchor recur, all
of them are a repeat and no text is moved.

The other surroundings of an anchor are sorted by the bytes that follow. That is the
part of the corpus's suffix array which begins with the anchor, and the bytes in
front of it are the same part of the Burrows-Wheeler transform. Breadth-first
backward extension splits each interval by the byte in front, one byte at a time,
and keeps the order within. Suffixes that share l bytes in front and 200 - l bytes
from the anchor on begin a common prefix of 200 bytes. Intervals of one suffix and
extensions beyond 200 bytes are never followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.llm.hashing import RunningHash, mix, text_blocks, utf8
from fenceline.llm.slots import may_occur, used_slots
from fenceline.session import checkpoint_root

LENGTH = 200
ANCHOR = 24
# Bytes before or behind an anchor that a string of LENGTH bytes around it can reach.
REACH = LENGTH - ANCHOR
# Surroundings handled by one task at a time, about 8 MB of text.
BIN = 20_000
# Bits of an anchor's position that number the bytes of one block of texts.
PLACE_BITS = 28
PLACE = np.uint64((1 << PLACE_BITS) - 1)


def anchor_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, RunningHash]:
    """Where the anchors of all 200-byte strings of the texts in ``data`` begin."""
    running = RunningHash(data)
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.int64), running
    at = np.arange(len(data) - ANCHOR + 1)
    # Hash and place in one number: its minimum is the first of the smallest hashes.
    least = running.of(at, at + ANCHOR) & ~PLACE | at.astype(np.uint64)
    width = 1
    while width * 2 <= REACH + 1:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    # Strings must not run from one text into the next.
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least = least[np.arange(len(least)) + LENGTH <= ends]
    return np.unique(least[np.diff(least, prepend=least[:1] + np.uint64(1)) != 0] & PLACE).astype(np.int64), running


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        data, offsets = utf8(block["text"])
        at, running = anchor_places(data, offsets)
        text = np.searchsorted(offsets, at, side="right") - 1
        before = np.minimum(at - offsets[text], REACH)
        after = np.minimum(offsets[text + 1] - at, LENGTH)
        whole = mix(running.of(at - before, at + after) + before.astype(np.uint64))
        anchor = running.of(at, at + ANCHOR)
        # Equal surroundings within a block recur for certain. One row with their number goes on
        # to its anchor; the others get keys of their own, so copies don't pile up in one task.
        _, first, group, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        spare = first[group] != np.arange(len(whole))
        anchor[spare] = whole[spare] = mix(whole[spare] + at[spare].astype(np.uint64) * np.uint64(5))
        yield pa.RecordBatch.from_arrays([
            block["id"].take(pa.array(text)), block["version"].take(pa.array(text)),
            pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
            pa.array(((at - offsets[text]) << 17) | (before << 9) | (after << 1)), pa.array(np.where(spare, 2, copies[group])),
        ], names=["id", "version", "anchor", "whole", "place", "copies"])


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An anchor's byte in its text, and how many bytes lie before it and from it on."""
    return places >> 17, places >> 9 & 255, places >> 1 & 255


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        data, offsets = utf8(block["text"])
        if not len(data):
            continue
        running = RunningHash(data)
        places = block["places"].flatten().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(block)), np.diff(block["places"].offsets.to_numpy()))
        at, before, after = unpack(places)
        at = at + offsets[text]
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays([
            block["id"].take(pa.array(text)), block["version"].take(pa.array(text)),
            pa.array(running.of(at, at + ANCHOR).view(np.int64)), pa.array(places),
            pa.array([raw[a:b] for a, b in zip(at - before, at + after)], pa.binary()),
        ], names=["id", "version", "anchor", "place", "near"])


def common_strings(near: np.ndarray, offsets: np.ndarray, before: np.ndarray,
                   after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far before it the nearest and the farthest repeated string begins.

    ``near`` holds the surroundings one after the other. An anchor without a
    repeated string has the farthest at -1.
    """
    count, steps = len(before), np.arange(LENGTH)
    behind = np.where(steps < after[:, None], near[np.minimum((offsets[:-1] + before)[:, None] + steps, len(near) - 1)], 0)
    behind = np.ascontiguousarray(behind, dtype=np.uint8)
    order = np.argsort(behind.view(f"S{LENGTH}").ravel(), kind="stable")
    behind, before, after = behind[order], before[order], after[order]
    front = near[np.maximum((offsets[:-1][order] + before)[:, None] - 1 - np.arange(REACH), 0)]
    differs = behind[1:] != behind[:-1]
    common = np.concatenate([[-1], np.where(differs.any(1), differs.argmax(1), LENGTH)])
    nearest, farthest = np.full(count, LENGTH), np.full(count, -1)
    # Suffixes still followed, by interval and within it in suffix order.
    rows, interval = np.arange(count), np.cumsum(common < ANCHOR)
    for taken in range(REACH + 1):
        run = np.cumsum(common < LENGTH - taken)
        long_enough = after[rows] >= LENGTH - taken
        live, of = rows[long_enough], interval[long_enough]
        same = (of[1:] == of[:-1]) & (run[live[1:]] == run[live[:-1]])
        found = live[np.concatenate([same, [False]])[:len(live)] | np.concatenate([[False], same])[:len(live)]]
        nearest[found], farthest[found] = np.minimum(nearest[found], taken), taken
        if taken == REACH:
            break
        more = before[rows] > taken
        rows, split = rows[more], interval[more] * 256 + front[rows[more], taken]
        by_byte = np.argsort(split, kind="stable")
        rows, split = rows[by_byte], split[by_byte]
        new = np.diff(split, prepend=-1) != 0
        several = ~(new & np.append(new[1:], True))[:len(new)]
        rows, interval = rows[several], np.cumsum(new)[several]
        if not len(rows):
            break
    back = np.empty(count, dtype=np.int64)
    back[order] = np.arange(count)
    return nearest[back], farthest[back]


def _expand(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    near = table["near"].combine_chunks().cast(pa.large_binary())
    near = near.chunk(0) if isinstance(near, pa.ChunkedArray) else near
    offsets = np.frombuffer(near.buffers()[1], dtype=np.int64)[near.offset:near.offset + len(near) + 1]
    at, before, after = unpack(table["place"].to_numpy())
    nearest, farthest = common_strings(np.frombuffer(near.buffers()[2], dtype=np.uint8), offsets, before, after)
    found = farthest >= 0
    return pa.table({"id": table["id"].filter(pa.array(found)), "version": table["version"].filter(pa.array(found)),
                     "start": pa.array((at - farthest)[found]), "stop": pa.array((at - nearest + LENGTH)[found])})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(id, version, spans)`` for texts with bytes to remove; spans may overlap."""
    anchors = texts.mapInArrow(_anchors, "id long, version long, anchor long, whole long, place long, copies long")
    same_whole = Window.partitionBy("anchor", "whole")
    marked = (anchors.withColumn("rank", F.row_number().over(same_whole.orderBy("id", "place")))
              .withColumn("wholes", F.sum("copies").over(same_whole))
              .withColumn("anchors", F.sum("copies").over(Window.partitionBy("anchor"))).where("anchors > 1"))
    # One of several equal surroundings stands for all when others differ from them.
    places = (marked.groupBy("id", "version").agg(
        F.collect_list(F.expr("CASE WHEN wholes > 1 THEN place END")).alias("recurring"),
        F.collect_list(F.expr("CASE WHEN rank = 1 AND anchors > wholes THEN place END")).alias("places")).checkpoint())
    open_places = places.where("size(places) > 0").select("id", "version", "places")
    near = (texts.where(may_occur(used_slots(open_places, "id", "version"), "id", "version"))
            .join(open_places, ["id", "version"]).dropDuplicates(["id", "version"])
            .mapInArrow(_surroundings, "id long, version long, anchor long, place long, near binary"))
    bins = open_places.agg(F.sum(F.size("places"))).first()[0] or 0
    found = (near.withColumn("bin", F.pmod(F.xxhash64("anchor"), F.lit(bins // BIN + 1))).groupBy("bin")
             .applyInArrow(_expand, "id long, version long, start long, stop long"))
    recurring = places.select("id", "version", F.explode("recurring").alias("place")).selectExpr(
        "id", "version", "(place >> 17) - (place >> 9 & 255) AS start", "(place >> 17) + (place >> 1 & 255) AS stop")
    return (recurring.union(found).groupBy("id", "version")
            .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
            text, kept, end, removed, runs = text or b"", [], 0, 0, 0
            reached = None
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if reached is None or start > reached:
                    kept.append(text[end:start])
                    runs += 1
                    end = start
                removed += max(0, stop - max(start, end))
                end = reached = max(end, stop)
            kept.append(text[end:])
            rows.append((len(text), removed, runs, b"".join(kept)))
        n_bytes, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes of strings of 200 bytes that also start elsewhere in the corpus.

    All copies of a passage go, the first one too. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that
    stay, which may begin or end inside a character. A null text counts as empty.
    Rows that repeat an id and a text are copies of each other. Other columns are
    left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    known = texts.where(F.octet_length("text") >= LENGTH).withColumn("id", F.coalesce("id", F.lit(-1)))
    spans = repeated_spans(known).checkpoint()
    touched = may_occur(used_slots(spans, "id", "version"), "key", "version")
    keyed = texts.withColumn("key", F.coalesce("id", F.lit(-1))).withColumn("touched", touched)
    joined = keyed.where("touched").join(spans.withColumnRenamed("id", "key"), ["key", "version"], "left")
    whole = keyed.where("NOT touched").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (joined.select("id", "text", "spans").union(whole.select("id", "text", "spans"))
            .mapInArrow(_removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """What is left of all ``documents`` without repeated passages, as a digest."""
    kept = without_repeated_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
