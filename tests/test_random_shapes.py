"""Random polygons against a plain Python statement of the containment rule.

Shapes are generated with a fixed seed on a coarse lattice so that many points
fall exactly on vertices and edges; cells are small relative to the shapes so
that the per-cell edge clipping and parity folding are exercised.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from fenceline.functions.coords import with_point
from fenceline.operators import fences as fence_ops
from fenceline.operators import nearest, spatial

from test_geometry import _even_odd

STEP = 0.001  # lattice step in degrees


def _shapes(seed: int, count: int):
    rng = random.Random(seed)
    shapes = []
    for k in range(count):
        n = rng.choice([1, 2, 3, 4, 5, 7, 9, 14])
        cx, cy = rng.randint(0, 60), rng.randint(0, 60)
        ring = [(cx + rng.randint(-12, 12), cy + rng.randint(-12, 12)) for _ in range(n)]
        if n > 3 and rng.random() < 0.3:
            ring.append(ring[0])  # closing repeat
        shapes.append((f"s{k:03d}", ring))
    return shapes


def _points(rng, ring):
    pts = set(ring)
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (x1 + x2) % 2 == 0 and (y1 + y2) % 2 == 0:
            pts.add(((x1 + x2) // 2, (y1 + y2) // 2))
    xs, ys = [p[0] for p in ring], [p[1] for p in ring]
    for _ in range(40):
        pts.add((rng.randint(min(xs) - 2, max(xs) + 2), rng.randint(min(ys) - 2, max(ys) + 2)))
    return pts


@pytest.mark.parametrize("seed,cell", [(1, 20_000), (2, 50_000), (3, 7_000)])
def test_random_shapes_match_plain_rule(spark, seed, cell):
    shapes = _shapes(seed, 40)
    rng = random.Random(seed + 100)
    text_rows = [(name, ";".join(f"{x * STEP:.3f},{y * STEP:.3f}" for x, y in ring)) for name, ring in shapes]
    verts = fence_ops.fences_from_text(spark.createDataFrame(text_rows, "name string, text string"),
                                       "name", "text")
    fences = fence_ops.fence_table(fence_ops.vertices(verts, "name", "lng", "lat"))
    points = {p for _, ring in shapes for p in _points(rng, ring)}
    df = spark.createDataFrame([(f"{x * STEP:.3f}", f"{y * STEP:.3f}") for x, y in points],
                               "lng string, lat string")
    tagged = spatial.with_containing(with_point(df, "lng", "lat"), fences, cell=cell).collect()
    e7 = 10_000
    rings = {name: [(x * e7, y * e7) for x, y in ring] for name, ring in shapes}
    for r in tagged:
        want = {name for name, ring in rings.items() if _even_odd(ring, r["px"], r["py"])}
        got = {h["key"] for h in r["_hits"]}
        assert got == want, (r["lng"], r["lat"])
        for h in r["_hits"]:
            ring = rings[h["key"]]
            on = any(min(a[0], b[0]) <= r["px"] <= max(a[0], b[0]) and min(a[1], b[1]) <= r["py"] <= max(a[1], b[1])
                     and abs((b[0] - a[0]) * (r["py"] - a[1]) - (b[1] - a[1]) * (r["px"] - a[0])) <= 100000
                     for a, b in zip(ring, ring[1:] + ring[:1]))
            assert h["on_boundary"] == on


def _nearest(boxes, px, py):
    best = None
    for name, (xmin, xmax, ymin, ymax) in boxes.items():
        d2 = float(2 * px - xmin - xmax) ** 2 + float(2 * py - ymin - ymax) ** 2
        r2 = float(xmax - xmin) ** 2 + float(ymax - ymin) ** 2
        cand = (0.0 if d2 <= r2 else d2, name)
        best = cand if best is None or cand < best else best
    return best[1]


def _border_distance(ring, px, py):
    """Distance to the nearest place on a ring, in exact steps up to the last square root."""
    best = math.inf
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        dx, dy = x2 - x1, y2 - y1
        t = Fraction((px - x1) * dx + (py - y1) * dy, dx * dx + dy * dy) if dx or dy else Fraction(0)
        t = min(max(t, Fraction(0)), Fraction(1))
        best = min(best, math.sqrt((px - x1 - t * dx) ** 2 + (py - y1 - t * dy) ** 2))
    return best


@pytest.mark.parametrize("seed,cell,few", [(4, 20_000, 2), (5, 100_000, 6), (6, 5_000, 1), (7, 10_000, 100)])
def test_random_nearest_matches_plain_rule(spark, seed, cell, few):
    shapes = _shapes(seed, 30)
    rng = random.Random(seed + 200)
    text_rows = [(name, ";".join(f"{x * STEP:.3f},{y * STEP:.3f}" for x, y in ring)) for name, ring in shapes]
    verts = fence_ops.fences_from_text(spark.createDataFrame(text_rows, "name string, text string"),
                                       "name", "text")
    fences = fence_ops.fence_table(fence_ops.vertices(verts, "name", "lng", "lat"))
    pts = {(rng.randint(-30, 100), rng.randint(-30, 100)) for _ in range(400)}
    pts |= {(rng.randint(-90000, 90000), rng.randint(-80000, 80000)) for _ in range(30)}
    df = spark.createDataFrame([(f"{x * STEP:.3f}", f"{y * STEP:.3f}") for x, y in pts], "lng string, lat string")
    got = nearest.nearest_area(with_point(df, "lng", "lat"), fences, out="area", sentinel="",
                               cell=cell, few=few).collect()
    e7 = 10_000
    boxes = {}
    for name, ring in shapes:
        xs, ys = [x * e7 for x, _ in ring], [y * e7 for _, y in ring]
        boxes[name] = (min(xs), max(xs), min(ys), max(ys))
    for r in got:
        assert r["area"] == _nearest(boxes, r["px"], r["py"]), (r["lng"], r["lat"])
    index = nearest.border_index(fences, cell, few)
    rings = {name: [(x * e7, y * e7) for x, y in ring] for name, ring in shapes}
    for r in nearest.nearest_border(with_point(df, "lng", "lat"), fences, index=index).collect():
        far = {name: _border_distance(ring, r["px"], r["py"]) for name, ring in rings.items()}
        least = min(far.values())
        assert r["distance"] == pytest.approx(least / 1e7, rel=1e-12, abs=1e-14)
        assert r["area"] == min(name for name, d in far.items() if d <= least + 0.01), (r["lng"], r["lat"])


def test_wide_fences_among_small_ones(spark):
    """A country, and a small fence with a stray corner far away, keep the index small and the answers right."""
    e7 = 10_000_000
    rings = {"country": [(100, 20), (130, 20), (130, 45), (100, 45)],
             "small": [(121, 31), (121.02, 31), (121.02, 31.02), (121, 31.02)],
             "stray": [(121, 31), (0, 0), (121.01, 31), (121.01, 31.01)]}
    texts = [(name, ";".join(f"{x},{y}" for x, y in ring)) for name, ring in rings.items()]
    verts = fence_ops.fences_from_text(spark.createDataFrame(texts, "name string, text string"), "name", "text")
    fences = fence_ops.fence_table(fence_ops.vertices(verts, "name", "lng", "lat"))
    rings = {name: [(round(x * e7), round(y * e7)) for x, y in ring] for name, ring in rings.items()}
    used = spatial.grids(fences, spatial.DEFAULT_CELL_E7)
    assert len(used) > 1
    assert sum(spatial.containment_index(own, cell).count() for cell, own, _ in used) < 3000
    rng = random.Random(8)
    places = [(121.01, 31.01), (110, 30), (100, 20), (131, 30), (50, 12.8), (-170, 80)]
    places += [(121 + rng.random() * 0.03, 31 + rng.random() * 0.03) for _ in range(60)]
    df = with_point(spark.createDataFrame([(f"{x:.6f}", f"{y:.6f}") for x, y in places], "lng string, lat string"), "lng", "lat")
    for r in spatial.locate_area(spatial.with_circles(spatial.with_containing(df, fences), fences), fences, sentinel="").collect():
        want = [name for name, ring in sorted(rings.items()) if _even_odd(ring, r["px"], r["py"])]
        assert [h["key"] for h in r["_hits"]] == want and r["area"] == (want or [""])[0]
        around = []
        for name, ring in sorted(rings.items()):
            (x1, x2), (y1, y2) = [(min(v), max(v)) for v in zip(*ring)]
            if (2 * r["px"] - x1 - x2) ** 2 + (2 * r["py"] - y1 - y2) ** 2 <= (x2 - x1) ** 2 + (y2 - y1) ** 2:
                around.append(name)
        assert [c["key"] for c in r["_circles"]] == around
