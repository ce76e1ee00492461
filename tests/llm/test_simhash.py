"""SimHash groups against a comparison of all pairs, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fenceline.llm import simhash


def group(values: list[int]) -> list[int]:
    """For each value, the place of the first one that links of at most two bits lead to."""
    found = list(range(len(values)))

    def first(i: int) -> int:
        while found[i] != i:
            found[i] = found[found[i]]
            i = found[i]
        return i
    for a, b in itertools.combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= 2:
            x, y = sorted((first(a), first(b)))
            found[y] = x
    return [first(i) for i in range(len(values))]


def by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [f"Wört{rng.randint(0, 400)}" for _ in range(900)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "x\x0by\x0cz", "a b c d", "y" * 3_000_000, " ".join(base)]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(900)] = "other"
        texts.append("  ".join(copy))
    texts += [" ".join(rng.choices(base, k=rng.randint(1, 30))) for _ in range(60)]
    values = [by_hand(t) for t in texts]
    first = group(values)
    rows = [(i * 2, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, component int").repartition(3)
    got = simhash.simhash_duplicates(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i * 2, f"{v:016x}", first[i] * 2) for i, v in enumerate(values)]


def test_words_are_the_same_across_blocks():
    text = b" ".join(b"w%d" % (i * i % 977) for i in range(400_000))
    assert len(text) > 1 << 20
    whole = simhash.fingerprint(text)
    words = text.split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert whole == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [1, 5, simhash.CROWDED])
def test_crowded_keys_lose_no_link_and_add_none(spark, crowded):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1, 1 << 63]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.choice((0, 1, 2, 3, 4))))
                     for c in centres for _ in range(90)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.close_values(spark.createDataFrame(signed, "value long"), crowded).collect()
    place = {v[0]: i for i, v in enumerate(signed)}
    assert all((values[place[a]] ^ values[place[b]]).bit_count() <= 2 for a, b in links)
    found = simhash.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    joined = {r["node"]: r["component"] for r in found}
    first = group(values)
    mine = [joined.get(v[0], v[0]) for v in signed]
    assert len(set(zip(mine, first))) == len(set(mine)) == len(set(first))


def test_no_rows_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert simhash.simhash_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "d e f"), (None, "g h i")]
    got = simhash.simhash_duplicates(spark.createDataFrame(rows, schema)).groupBy("component_id").agg(F.count("*")).collect()
    assert {r[0]: r[1] for r in got} == {4: 3, None: 1}
