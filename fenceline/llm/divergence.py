"""How the sources of a language differ in their use of words.

Every language keeps the terms that enough of its documents hold, and numbers them by
frequency. The counts of a source are the leaves of a segment tree over those numbers,
cut into blocks that different tasks take. Within a block, equal subtrees of all
sources are one node, so the rare terms that most sources lack take hardly any room.
The distance of two sources comes from walking their trees together; a pair of nodes
that was met before keeps its price and isn't entered again.

All shares are integers in parts of a billion, so results are exact and the same in
any order of summation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.llm.hashing import text_blocks, utf8
from fenceline.llm.places import with_places
from fenceline.llm.words import LETTERS, word_blocks
from fenceline.session import checkpoint_root

# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
# Added to every count, so that a missing term has a share as well.
SMOOTHING = 5
BILLION = 10 ** 9
# Levels of a block's trees: each block covers 2 ** 10 terms.
HEIGHT = 10
# Counts that a task gathers before it hands them on.
GATHERED = 250_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("n", pa.int64()), ("documents", pa.int64())])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, and a row with the empty term for each group."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))

    def handed_on() -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, documents[term])
                for group, (counts, documents) in found.items() for term, n in counts.items()]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), COUNTS)], schema=COUNTS)

    for block in text_blocks(batches):
        data, starts = utf8(block["text"])
        data = data.tobytes().translate(LETTERS)
        for a, b, *group in zip(starts, starts[1:], block["lang"].to_pylist(), block["source"].to_pylist()):
            counts, documents = found[tuple(group)]
            held: set[bytes] = set()
            for words in word_blocks(data[a:b]):
                counts.update(words)
                held.update(words)
            documents.update(held)
        if sum(len(counts) for counts, _ in found.values()) > GATHERED:
            yield handed_on()
    if found:
        yield handed_on()


class Trees:
    """Segment trees of ``2 ** height`` counts in which equal subtrees are one node."""

    def __init__(self, height: int = HEIGHT):
        self.height = height
        # A leaf is (count,), any other node the numbers of its two halves.
        self.nodes: list[tuple[int, ...]] = []
        self._known: dict[tuple[int, ...], int] = {}

    def _node(self, parts: tuple[int, ...]) -> int:
        number = self._known.setdefault(parts, len(self.nodes))
        if number == len(self.nodes):
            self.nodes.append(parts)
        return number

    def add(self, counts: dict[int, int]) -> int:
        """The root of a tree with these counts by place; other places count 0."""
        level, empty = {place: self._node((n,)) for place, n in counts.items()}, self._node((0,))
        for _ in range(self.height):
            level = {half: self._node((level.get(2 * half, empty), level.get(2 * half + 1, empty)))
                     for half in {place // 2 for place in level}}
            empty = self._node((empty, empty))
        return level.get(0, empty)

    def distance(self, a: int, b: int, total_a: int, total_b: int) -> int:
        """Sum of the differences in share over all places of two trees."""
        prices: dict[tuple[int, int], int] = {}

        def price(x: int, y: int) -> int:
            found = prices.get((x, y))
            if found is None:
                left, right = self.nodes[x], self.nodes[y]
                found = prices[x, y] = (abs(share(left[0], total_a) - share(right[0], total_b)) if len(left) == 1
                                        else price(left[0], right[0]) + price(left[1], right[1]))
            return found
        return price(a, b)


def share(count: int, total: int) -> int:
    """Smoothed share of a term in parts of a billion, 1 at least."""
    return 1 + BILLION * (count + SMOOTHING) // total


def _block_distances(height: int):
    """Distances of all pairs of sources over one block of a language's terms."""
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        trees, roots = Trees(height), []
        for source, own in rows.groupby("source", sort=True):
            head = own["place"] < 0
            counts = own[~head]
            roots.append((source, trees.add(dict(zip(counts["place"].tolist(), counts["n"].tolist()))),
                          int(own.loc[head, "n"].iloc[0])))
        # Places past the last term are 0 in every tree; what they add is taken off again.
        unused = (1 << height) - int(rows["width"].max())
        found = [(rows["lang"].iloc[0], a, b, trees.distance(x, y, m, n) - unused * abs(share(0, m) - share(0, n)))
                 for (a, x, m), (b, y, n) in combinations(roots, 2)]
        return pd.DataFrame(found, columns=["lang", "source", "item", "value"])
    return of


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 50, height: int = HEIGHT,
                      lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    A term is a run of letters or non-ASCII characters, with A-Z lower-cased; a language
    keeps those that ``least_documents`` of its documents hold. Rows of part ``pair``
    give for every source each other source of its language, with the summed difference
    of their shares; rows of part ``term`` give the ``top`` terms whose share in the
    source exceeds that in the language, with the difference. ``rank`` counts from 1 by
    falling ``value``, then by ``item``.

    Null texts, languages and sources count as empty ones, and the empty language or
    source is one like any other. A source without terms still has its pairs; in a
    language that keeps no term they are all 0. Rows that repeat are counted each
    time. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    everywhere = Window.partitionBy("lang", "term")
    counts = (texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long")
              .repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
              .withColumn("in_lang", F.sum("n").over(everywhere))
              .withColumn("documents", F.sum("documents").over(everywhere))
              .where((F.col("documents") >= least_documents) | (F.col("term") == ""))
              .drop("documents").checkpoint())
    terms = counts.where("term <> ''")
    numbered = with_places(terms.select("lang", "term", "in_lang").distinct(), "lang", [F.desc("in_lang"), F.asc("term")])

    # What a source's and its language's shares are divided by.
    kept = numbered.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("in_lang").alias("all"))
    smooth = F.coalesce("terms", F.lit(0)) * SMOOTHING
    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("own")).join(kept, "lang", "left")
              .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                      F.greatest(F.col("own") + smooth, F.lit(1)).alias("total"),
                      (F.col("all") + smooth).alias("lang_total"))).checkpoint()

    width = 1 << height
    heads = (groups.withColumn("block", F.explode(F.expr(f"sequence(0, greatest(terms - 1, 0) div {width})")))
             .select("lang", "block", "source", F.lit(-1).cast("long").alias("place"), F.col("total").alias("n"),
                     F.least(F.col("terms") - F.col("block") * width, F.lit(width)).alias("width")))
    cells = terms.join(numbered.select("lang", "term", "at"), ["lang", "term"]).select(
        "lang", F.expr(f"at div {width}").alias("block"), "source", (F.col("at") % width).alias("place"), "n",
        F.lit(0).cast("long").alias("width"))
    one_way = (heads.union(cells).groupBy("lang", "block")
               .applyInPandas(_block_distances(height), "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).checkpoint())
    pairs = one_way.union(one_way.select("lang", "item", "source", "value"))

    def share_of(count: str, total: str) -> str:
        return f"(1 + CAST({BILLION} AS DECIMAL(12,0)) * ({count} + {SMOOTHING}) div {total})"

    overused = (terms.where("n > 0").join(groups, ["lang", "source"])
                .select("lang", "source", F.col("term").alias("item"),
                        F.expr(f"{share_of('n', 'total')} - {share_of('in_lang', 'lang_total')}").alias("value"))
                .where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .union(overused.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top)
                   .select(columns)))


def source_divergence_report(spark: SparkSession, source: str) -> DataFrame:
    """Divergence of all sources of the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{source}/documents.parquet"))
