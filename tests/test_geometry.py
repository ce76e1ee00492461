"""Containment and nearest-area lookups on hand-worked shapes.

Shapes and expected answers are worked out by hand from the even-odd rule with
a westward ray, the on-edge tolerance of 1e-9 square degrees, and the
bounding-circle / nearest-centre rule. A plain Python version of the same rule
checks ring rotation and reversal.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import fences as fence_ops
from fenceline.operators import nearest, spatial

# name, ring text, points inside or on the border, points outside
CASES = [
    ("square", "0,0;4,0;4,4;0,4", [(2, 2), (0, 2), (4, 4)], [(5, 2), (5, 4), (5, 0)]),
    ("diamond", "0,2;2,0;4,2;2,4", [(2, 2), (1, 1)], [(5, 2), (3, 4), (0.5, 0.5)]),
    ("concave", "0,0;6,0;6,4;4,4;4,2;2,2;2,4;0,4", [(5, 2), (3, 2)], [(3, 3)]),
    ("crossing", "0,0;4,4;4,0;0,4", [(1, 2), (2, 2)], [(2, 1)]),
    ("tolerance", "0,0;0.01,0;0.01,0.01", [(0.005, 0.0050001)], [(0.005, 0.0050002), (0.005, -0.0000001)]),
    ("segment", "0,0;4,4", [(2, 2)], [(3, 2)]),
    ("point", "1,1", [(1, 1)], [(2, 1)]),
]


def _fences(spark, texts):
    df = spark.createDataFrame(texts, "name string, text string")
    verts = fence_ops.fences_from_text(df, "name", "text")
    return fence_ops.fence_table(fence_ops.vertices(verts, "name", "lng", "lat"))


def _points(spark, rows):
    df = spark.createDataFrame([(k, str(x) if x is not None else None, str(y)) for k, x, y in rows],
                               "case string, lng string, lat string")
    return with_point(df, "lng", "lat")


@pytest.mark.parametrize("cell", [100_000, 10_000_000])
def test_containment_cases(spark, cell):
    fences = _fences(spark, [(n, t) for n, t, _, _ in CASES])
    pts = [(n, x, y) for n, _, ins, outs in CASES for x, y in ins + outs]
    pairs = spatial.polygon_join(_points(spark, pts), fences, cell=cell)
    hits = {(r["case"], float(r["lng"]), float(r["lat"])) for r in pairs.where(F.col("case") == F.col("key")).collect()}
    for name, _, ins, outs in CASES:
        for x, y in ins:
            assert (name, float(x), float(y)) in hits, (name, x, y)
        for x, y in outs:
            assert (name, float(x), float(y)) not in hits, (name, x, y)


def test_on_boundary_flag(spark):
    fences = _fences(spark, [("square", "0,0;4,0;4,4;0,4")])
    pairs = spatial.polygon_join(_points(spark, [("square", 2, 2), ("square", 0, 2), ("square", 4, 4)]),
                                 fences, cell=1_000_000)
    flags = {(float(r["lng"]), float(r["lat"])): r["on_boundary"] for r in pairs.collect()}
    assert flags == {(2.0, 2.0): False, (0.0, 2.0): True, (4.0, 4.0): True}


def _even_odd(ring, px, py):
    """Plain Python statement of the containment rule, E7 integers."""
    n = len(ring)
    crossings = 0
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2) and abs(cross) <= 100000:
            return True
        if ((y1 >= py) != (y2 >= py)) and ((y2 > y1) == (cross < 0)):
            crossings += 1
    return crossings % 2 == 1


def test_rotation_and_reversal_do_not_matter(spark):
    base = [(0, 0), (6, 0), (6, 4), (4, 4), (4, 2), (2, 2), (2, 4), (0, 4)]
    variants = []
    for k in range(len(base)):
        rot = base[k:] + base[:k]
        variants.append(rot)
        variants.append(rot[::-1])
    texts = [(f"v{i:02d}", ";".join(f"{x},{y}" for x, y in ring)) for i, ring in enumerate(variants)]
    fences = _fences(spark, texts)
    grid = [(x / 2, y / 2) for x in range(-1, 14) for y in range(-1, 10)]
    pts = _points(spark, [("p", x, y) for x, y in grid])
    tagged = spatial.with_containing(pts, fences, cell=3_000_000).collect()
    ring_e7 = [(x * 10_000_000, y * 10_000_000) for x, y in base]
    for r in tagged:
        keys = {h["key"] for h in r["_hits"]}
        expected = _even_odd(ring_e7, r["px"], r["py"])
        assert keys == ({name for name, _ in texts} if expected else set()), (r["lng"], r["lat"])


def test_locate_area_keeps_rows_and_picks_smallest_key(spark):
    fences = _fences(spark, [("b", "0,0;4,0;4,4;0,4"), ("a", "2,2;6,2;6,6;2,6")])
    # The same point twice, an overlap point, an invalid point and a miss.
    pts = _points(spark, [("x", 3, 3), ("x", 3, 3), ("x", 1, 1), ("x", None, 1), ("x", 9, 9)])
    out = spatial.locate_area(pts, fences, out="area", sentinel="", cell=1_000_000).collect()
    assert sorted(r["area"] for r in out) == ["", "", "a", "a", "b"]


NEAREST_POINTS = [((7.5, 4), "A"), ((8, 4), "A"), ((8.2, 4), "B"), ((100, 4), "B"),
                  ((6.5, 20), "A"), ((None, 4), "")]


@pytest.mark.parametrize("cell,few", [(100_000, 12), (10_000_000, 12), (10_000_000, 1)])
def test_nearest_cases(spark, cell, few):
    fences = _fences(spark, [("A", "0,0;6,0;6,8;0,8"), ("B", "9,3;11,3;11,5;9,5")])
    pts = _points(spark, [("n", x, y) for (x, y), _ in NEAREST_POINTS])
    got = nearest.nearest_area(pts, fences, out="area", sentinel="", cell=cell, few=few).collect()
    want = {(str(x) if x is not None else None, str(y)): k for (x, y), k in NEAREST_POINTS}
    assert {(r["lng"], r["lat"]): r["area"] for r in got} == want


def test_nearest_with_no_fences(spark):
    fences = _fences(spark, [("A", "0,0;6,0;6,8;0,8")]).where("false")
    pts = _points(spark, [("n", 1, 1)])
    assert nearest.nearest_area(pts, fences, out="area", sentinel="").first()["area"] == ""


def test_circle_pairs(spark):
    fences = _fences(spark, [("A", "0,0;6,0;6,8;0,8"), ("B", "9,3;11,3;11,5;9,5")])
    pts = _points(spark, [("c", 8, 4), ("c", 9, 4), ("c", 20, 20)])
    pairs = spatial.circle_join(pts, fences, key_out="name", distance_out="d", cell=1_000_000).collect()
    got = sorted((r["lng"], r["name"], round(r["d"], 9)) for r in pairs)
    assert got == [("8", "A", 5.0), ("9", "B", 1.0)]
