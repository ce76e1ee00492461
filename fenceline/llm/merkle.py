"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a source, in order, are joined in runs of 16 until
one digest is left, the source's subroot; subroots are joined the same way into the
root. Whoever holds the root can check any single row with that row's proof: the
digests beside it on every level.

Proofs are found by pointer jumping. At first each node knows the digests beside it
and its parent. Joining the table of nodes with itself lets every node take over the
steps of the ancestor it has reached, so the distance doubles with each join and a
tree of height h needs log2(h) joins. The 16 leaves of a run share one row of that
table and are told apart at the end, so leaves take no part in those joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.places import with_places
from fenceline.session import checkpoint_root

# Nodes joined into one.
RUN = 16
# The tree of subroots. Trees of sources are named '=' and the source, or '' for rows without one.
UPPER = "^"
PATH = "node string, ancestor string, level int, steps array<struct<left:string,right:string,digest:string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of some values: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests that a proof consists of, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _step(digests: str, at: str, parent: str) -> str:
    """The digests beside number ``at`` (from 0) of a run, and that of the run."""
    return (f"named_struct('left', array_join(slice({digests}, 1, {at}), ''),"
            f" 'right', array_join(slice({digests}, {at} + 2, {RUN}), ''), 'digest', {parent})")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """Join runs of nodes in all trees that still have several."""
    child = F.struct((F.col("at") % RUN).alias("place"), "node", "digest")
    return (nodes.where("size > 1")
            .groupBy("tree", F.expr(f"at div {RUN}").alias("at"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"))
            .agg(F.array_sort(F.collect_list(child)).alias("children"))
            .withColumn("node", F.concat_ws("/", "tree", F.lit(level), "at"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)).checkpoint())


def with_proofs(leaves: DataFrame, source: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their digest in ``leaf``.

    ``proof`` lists, from the row upwards, the digests to its left and to its right as
    joined text, and the digest of the node above. Rows are ordered within their
    ``source`` by ``order``, nulls first, then by digest; equal rows are separate leaves.
    A missing source comes first among the sources. A single row is its own subroot,
    and a single subroot is the root; their proofs have no step for that. No rows give
    an empty result. Columns of these three names are replaced.
    """
    spark = leaves.sparkSession
    checkpoint_root(spark)
    leaves = leaves.drop("subroot", "root", "proof")
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
                         F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    # Written once, as sorting by ranges reads its input twice.
    placed = with_places(rows.checkpoint(), "tree", [F.col(f"row.`{c}`") for c in (*order, leaf)])
    runs = (placed.groupBy("tree", F.expr(f"at div {RUN}").alias("at"), F.col("size").alias("leaves"))
            .agg(F.array_sort(F.collect_list(F.struct((F.col("at") % RUN).cast("int").alias("place"), "row")),
                              lambda a, b: a["place"] - b["place"]).alias("rows"))
            .withColumn("digests", F.transform("rows", lambda r: r["row"][leaf]))
            .withColumn("node", F.concat_ws("/", "tree", F.lit(1), "at"))
            .withColumn("digest", F.when(F.col("leaves") == 1, F.col("digests")[0])
                        .otherwise(F.sha2(F.array_join("digests", ""), 256))).checkpoint())

    nodes = runs.select("tree", "at", F.expr(f"(leaves + {RUN - 1}) div {RUN}").alias("size"), "node", "digest")
    level, parents, tops = 1, [], []
    for upper in (False, True):
        if upper:
            subroots = reduce(DataFrame.union, tops).select(F.lit(UPPER).alias("tree"), F.col("tree").alias("name"),
                                                            "node", "digest")
            nodes, tops = with_places(subroots, "tree", ["name"]).select("tree", "at", "size", "node", "digest"), []
        most = nodes.agg(F.max("size")).first()[0] or 0
        tops.append(nodes.where("size = 1").select("tree", "node", "digest"))
        while most > 1:
            level, most = level + 1, -(-most // RUN)
            parents.append((level, _parents(nodes, level)))
            nodes = parents[-1][1].select("tree", "at", "size", "node", "digest")
            tops.append(nodes.where("size = 1").select("tree", "node", "digest"))
    root = reduce(DataFrame.union, tops).first()

    paths = spark.createDataFrame([], PATH)
    for above, table in parents:
        paths = paths.union(table.select("node", "digest", "children", F.posexplode("children").alias("i", "child")).select(
            "child.node", F.col("node").alias("ancestor"), F.lit(above - 1).alias("level"),
            F.expr(f"array({_step('children.digest', 'i', 'digest')})").alias("steps")))
    distance = 1
    while distance < len(parents):
        # Only nodes with this many levels below them can be that far above another one.
        further = paths.where(F.col("level") > distance).select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("steps").alias("more"))
        ended = paths.where(F.col("ancestor") == root["node"])
        paths = ended.union(paths.where(F.col("ancestor") != root["node"]).join(further, "ancestor").select(
            "node", F.col("next").alias("ancestor"), "level", F.concat("steps", "more").alias("steps"))).checkpoint()
        distance *= 2

    own = F.expr(f"CASE WHEN leaves > 1 THEN array({_step('digests', 'i', 'digest')}) ELSE array() END")
    # A source of n rows has as many levels as n - 1 has hexadecimal digits.
    height = F.when(F.col("leaves") > 1, F.length(F.hex(F.col("leaves") - 1))).otherwise(0)
    return (runs.join(paths.select("node", "steps"), "node", "left")
            .select("leaves", "digests", "digest", "steps", F.posexplode("rows").alias("i", "found"))
            .select("found.row", height.alias("height"),
                    F.concat(own, F.coalesce("steps", F.array())).alias("proof"))
            .select("row.*", F.when(F.col("height") == 0, F.col(f"row.`{leaf}`"))
                    .otherwise(F.get("proof", F.col("height") - 1)["digest"]).alias("subroot"),
                    F.coalesce(F.try_element_at("proof", F.lit(-1))["digest"], F.col(f"row.`{leaf}`")).alias("root"),
                    "proof"))
