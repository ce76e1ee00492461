"""Divergence of sources against plain arithmetic, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fenceline.llm import divergence


def by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [tuple(x or "" for x in r[:3]) for r in rows]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        held[lang].update(set(words))
    out = set()
    for lang in held:
        terms = [t for t, n in held[lang].items() if n >= least]
        own = {s: {t: c[t] for t in terms} for (x, s), c in counts.items() if x == lang}
        own[None] = {t: sum(c[t] for s, c in own.items()) for t in terms}
        share = {s: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c.values()) + 5 * len(terms)) for t in terms}
                 for s, c in own.items()}
        for s in set(own) - {None}:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in terms), o.encode(), o) for o in set(own) - {None, s}]
            over = [(share[None][t] - share[s][t], t.encode(), t) for t in terms
                    if own[s][t] and share[s][t] > share[None][t]]
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(over)[:top])}
    return out


@pytest.mark.parametrize("height", [2, 10])
def test_values_and_ranks_equal_plain_arithmetic(spark, height):
    rng = random.Random(2)
    words = ["the", "The", "né", "中文", "x", "İ", "zz", "ab-cd", "it's", "e5f", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None, ""]),
             " ".join(rng.choices(words, weights=range(1, 31), k=rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", "a", None), ("en", "only blanks", " 12 "), ("xx", "p", "rare"), ("xx", "q", None), ("yy", "one", "")] + rows[:9]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n int, term string")
    got = [tuple(r) for r in divergence.source_divergence(docs.repartition(4), 20, 7, height).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 20, 7)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(empty).count() == 0


def test_equal_subtrees_are_one_node():
    trees = divergence.Trees()
    a, b = trees.add({0: 3, 700: 1}), trees.add({0: 3, 700: 1})
    assert a == b and len(trees.nodes) == 3 * divergence.HEIGHT + 2
    assert trees.distance(a, trees.add({}), 10 ** 9, 10 ** 9) == 4
