"""Merkle proofs against a tree built by hand; all rows are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fenceline.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[str]]:
    """The top digest, and for each leaf the joined digests beside its way up."""
    beside, place, nodes = [""] * len(digests), list(range(len(digests))), digests
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(nodes)))
            beside[leaf] += "".join(nodes[i] for i in run if i != at)
        place = [at // 16 for at in place]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def test_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "né")], "a long, b string, c string, d string")
    assert row.select(merkle.digest("a", "b", "c", "d")).first()[0] == sha("1:7", "-", "0:", "3:né")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300}, {None: 40, "": 1, "b": 4700, "é": 17, "Z": 16, "z": 2},
                                   {f"s{i:02d}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(i * 5 % 9973, name, sha(str(i * 5 % 9973)), "x") for i, name in enumerate(
        n for n, size in sizes.items() for _ in range(size))]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string").repartition(5)
    got = {r["doc_id"]: r for r in merkle.with_proofs(leaves, "source", ["doc_id"]).select(
        "doc_id", "subroot", "root", merkle.siblings_digest("proof").alias("beside"),
        merkle.folded("leaf", "proof").alias("folded"),
        merkle.folded(F.sha2("leaf", 256), "proof").alias("forged")).collect()}
    assert len(got) == len(rows)
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    own = {n: sorted(r for r in rows if r[1] == n) for n in names}
    below = {n: tree([r[2] for r in own[n]]) for n in names}
    root, upper = tree([below[n][0] for n in names])
    for name, above in zip(names, upper):
        for row, beside in zip(own[name], below[name][1]):
            r = got[row[0]]
            assert (r["subroot"], r["root"], r["folded"]) == (below[name][0], root, root)
            assert r["beside"] == sha(beside, above) and r["forged"] != root


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, source string, leaf string, tags map<string,int>"
    assert merkle.with_proofs(spark.createDataFrame([], schema), "source", ["doc_id"]).count() == 0
    rows = spark.createDataFrame([(None, None, sha("x"), {"a": 1})] * 40, schema)
    found = merkle.with_proofs(rows, "source", ["doc_id"])
    assert found.where(merkle.folded("leaf", "proof") == F.col("root")).count() == 40
