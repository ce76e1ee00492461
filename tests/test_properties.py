"""Properties of the lookups on the real tables, and plan shape checks."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from fenceline.functions.coords import with_point
from fenceline.operators import nearest, spatial
from fenceline.plans import common, devices, reports, visits
from fenceline.sources.tables import load

from helpers import data_dir

SMALL = data_dir("sf0.001")


def _visit_points(spark, folder):
    return with_point(load(spark, folder, "st_visitor_map").select("user_mac", "longitude", "latitude"),
                      "longitude", "latitude")


def test_cell_size_does_not_change_answers(spark):
    fences = common.plate_fences(spark, SMALL)
    pts = _visit_points(spark, SMALL)
    runs = [Counter(tuple(r) for r in spatial.locate_area(pts, fences, cell=c)
                    .select("longitude", "latitude", "area").collect())
            for c in (20_000, 100_000, 500_000)]
    assert runs[0] == runs[1] == runs[2]
    near = [Counter(tuple(r) for r in nearest.nearest_area(pts, fences, sentinel=0, cell=c, few=k)
                    .select("longitude", "latitude", "area").collect())
            for c, k in ((100_000, 12), (50_000, 3), (1_000_000, 2))]
    assert near[0] == near[1] == near[2]


def test_locate_is_smallest_pair_key_and_keeps_rows(spark):
    fences = common.plate_fences(spark, SMALL)
    pts = _visit_points(spark, SMALL)
    doubled = pts.unionByName(pts)
    located = spatial.locate_area(doubled, fences)
    assert located.count() == doubled.count()
    pairs = spatial.polygon_join(pts, fences).groupBy("longitude", "latitude").agg(F.min("key").alias("k"))
    smallest = {(r[0], r[1]): r[2] for r in pairs.collect()}
    for r in spatial.locate_area(pts, fences).select("longitude", "latitude", "area").collect():
        assert r["area"] == smallest.get((r["longitude"], r["latitude"]), 0)


def test_partitioning_does_not_change_answers(spark):
    fences = common.plate_fences(spark, SMALL)
    pts = _visit_points(spark, SMALL)
    a = Counter(tuple(r) for r in spatial.locate_area(pts, fences).select("longitude", "latitude", "area").collect())
    b = Counter(tuple(r) for r in spatial.locate_area(pts.repartition(13), fences)
                .select("longitude", "latitude", "area").collect())
    assert a == b


def test_shuffle_join_path_gives_the_same_answers(spark):
    fences = common.plate_fences(spark, SMALL)
    pts = _visit_points(spark, SMALL)
    a = Counter(tuple(r) for r in spatial.locate_area(pts, fences).select("longitude", "latitude", "area").collect())
    b = Counter(tuple(r) for r in spatial.locate_area(pts, fences, broadcast_limit=0)
                .select("longitude", "latitude", "area").collect())
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_plan_is_jvm_only_and_broadcast(spark):
    plan = _plan(common.visit_plates(spark, SMALL))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    near = _plan(devices._home_cycles(spark, SMALL))
    assert "BroadcastHashJoin" in near and "EvalPython" not in near
    assert "CartesianProduct" not in near and "BroadcastNestedLoopJoin" not in near


def test_scan_prunes_columns(spark):
    plan = _plan(visits.plate_hourly_profile(spark, SMALL))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    visit_scans = [s for s in schemas if "longitude" in s]
    assert visit_scans and all("city" not in s and "case_id" not in s for s in visit_scans)


def test_approx_distinct_within_bound(spark):
    approx = {r[0]: r[1] for r in visits.plate_visitors_approx(spark, data_dir("sf0.01")).collect()}
    exact_df = (common.visit_plates(spark, data_dir("sf0.01")).where("plate_id <> 0")
                .groupBy("plate_id").agg(F.countDistinct(F.lower("user_mac")).alias("n")))
    exact = {r[0]: r[1] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _exact_quantile(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values)) - 1]


def test_approx_quantiles_within_bound(spark):
    folder = data_dir("sf0.01")
    approx = {r["consume_cycle"]: r for r in devices.cycle_distance_quantiles_approx(spark, folder).collect()}
    by_cycle = {}
    for r in devices.home_cycle_distance(spark, folder).select("consume_cycle", "distance").collect():
        by_cycle.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(by_cycle)
    for k, vals in by_cycle.items():
        assert approx[k]["homes"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = _exact_quantile(vals, q)
            assert abs(approx[k][col] - exact) <= 0.05 * exact

    medians = {r["district_id"]: r for r in reports.district_unit_price_approx(spark, folder).collect()}
    deals = reports._after(spark, folder, "bl_deal_info").where(
        "district_id IS NOT NULL AND deal_area > 0 AND deal_price IS NOT NULL")
    per = {}
    for r in deals.select("district_id", (F.col("deal_price") / F.col("deal_area"))).collect():
        per.setdefault(r[0], []).append(r[1])
    assert set(per) == set(medians)
    for k, vals in per.items():
        assert medians[k]["deals"] == len(vals)
        exact = _exact_quantile(vals, 0.5)
        assert abs(medians[k]["median_unit_price"] - exact) <= 0.01 * exact


def test_widest_distance_hull_path_matches_pairs(spark):
    import numpy as np
    from fenceline.operators.hull import widest_distance
    rng = np.random.default_rng(7)
    # A made-up device with a dense cloud, one with points on a line, and small ones.
    rows = [("cloud", int(x), int(y)) for x, y in
            {(int(a), int(b)) for a, b in rng.normal(0, 5e5, size=(3000, 2))}]
    rows += [("line", i * 1000, i * 1000) for i in range(200)]
    rows += [("pair", 0, 0), ("pair", 30000, 40000), ("one", 5, 5)]
    pts = spark.createDataFrame(rows, "key string, x bigint, y bigint")
    direct = {}
    for key in {r[0] for r in rows}:
        own = np.array([r[1:] for r in rows if r[0] == key], dtype=float)
        direct[key] = max(np.hypot(*(own - p).T).max() for p in own) / 1e7
    hulled = {r[0]: r[1] for r in widest_distance(pts, chunk_points=97).collect()}
    assert set(direct) == set(hulled) == {"cloud", "line", "pair", "one"}
    for k in direct:
        assert abs(direct[k] - hulled[k]) <= 1e-12, k
    assert direct["pair"] == 50000 / 1e7 and direct["one"] == 0.0


def test_spread_hull_path_on_real_tables(spark):
    from fenceline.operators.hull import widest_distance
    from fenceline.plans.devices import _distinct_points
    homes = _distinct_points(load(spark, data_dir("sf0.01"), "td_home_geospatial_new"),
                             "home_longitude", "home_latitude").withColumnRenamed("mac", "key")
    a = {r[0]: r[1] for r in widest_distance(homes).collect()}
    b = {r[0]: r[1] for r in widest_distance(homes, chunk_points=2).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_nearest_shuffle_path_gives_the_same_answers(spark):
    fences = common.plate_fences(spark, SMALL)
    pts = _visit_points(spark, SMALL)
    a = Counter(tuple(r) for r in nearest.nearest_area(pts, fences, sentinel=0)
                .select("longitude", "latitude", "area").collect())
    b = Counter(tuple(r) for r in nearest.nearest_area(pts, fences, sentinel=0, broadcast_limit=0)
                .select("longitude", "latitude", "area").collect())
    assert a == b
