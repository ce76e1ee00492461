"""Reports over small tables whose results were worked out by hand. All rows are made up."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fenceline.operators.components import components
from fenceline.plans import audiences, coverage, prices, profiles, reports, visits

SCHEMAS = {
    "base_plate_coordinates": "plate_id int, lng float, lat float, sort_id int",
    "base_plate": "plate_id int, plate_name string, district_id bigint",
    "base_district": "district_id bigint, district_name string",
    "base_consume_cycle_coordinates": "name string, lng string, lat string, sort_id int",
    "st_visitor_map": "type string, user_mac string, longitude string, latitude string, case_id bigint, city string,"
                      " create_time timestamp_ntz, plate_id int",
    "td_home_geospatial_new": "mac string, home_longitude string, home_latitude string, type string",
    "td_work_geospatial_new": "mac string, work_longitude string, work_latitude string, type string",
    "bl_project_info": "id bigint, source_project_id bigint, project_name string, lng string, lat string, plate_id int,"
                       " plate_name string, district_id bigint, district_name string",
    "bl_deal_info": "source_project_id bigint, plate_id int, plate_name string, district_id bigint, district_name string,"
                    " deal_date date, deal_area double, deal_price double",
    "bl_marketable_info": "source_project_id bigint, plate_id int, plate_name string, district_id bigint,"
                          " district_name string, stat_date date, marketable_units int",
    "bl_supply_info": "source_project_id bigint, plate_id int, plate_name string, district_id bigint, district_name string,"
                      " supply_date date, supply_units int",
}
ANY = "02:00:00:00:00:00"


def square(key, x: float, y: float, side: float) -> list[tuple]:
    return [(key, x + dx * side, y + dy * side, i) for i, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)])]


def visit(mac: str, x, y, site=None, day: str = "2024-01-05") -> tuple:
    return "app", mac, str(x), str(y), site, None, datetime.fromisoformat(day) if day else None, None


PLATES = square(1, 0.0, 0.0, 1.0) + square(2, 2.0, 0.0, 1.0)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the given tables, and the others without rows."""
    def write(**tables) -> str:
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def rows(df) -> Counter:
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_gap_distances(spark, folder):
    seen = [visit("a", 1.25, 0.5), visit("b", 1.5, 0.5), visit("b", 1.5, 0.5), visit("c", 4, 2), visit("d", 100, 0.5),
            visit("e", 0.5, 0.5), visit("f", 1, 1), visit("g", "n/a", 0.5)]
    found = coverage.plate_nearest_gap(spark, folder(base_plate_coordinates=PLATES, st_visitor_map=seen))
    assert rows(found.select("user_mac", "nearest_plate_id", "distance")) == Counter(
        [("a", 1, 0.25), ("b", 1, 0.5), ("b", 1, 0.5), ("c", 2, round(math.sqrt(2), 9)), ("d", 2, 97.0)])


def test_gaps_without_any_plate(spark, folder):
    found = coverage.plate_nearest_gap(spark, folder(st_visitor_map=[visit("a", 1, 1)]))
    assert rows(found.select("nearest_plate_id", "distance")) == Counter([(None, None)])


def test_gap_regions_join_sides_and_not_corners(spark, folder):
    places = [(1.205, 0.005), (1.215, 0.005), (1.215, 0.015), (1.225, 0.025), (-0.005, -0.005), (-0.015, -0.005)]
    seen = [visit("A", *places[0]), visit("a", *places[0]), visit("b", *places[1])] + [visit("a", *p) for p in places[2:]]
    found = coverage.fence_gap_regions(spark, folder(base_plate_coordinates=PLATES, st_visitor_map=seen))
    assert rows(found) == Counter([(120, 0, 3, 120, 121, 0, 1, 4, 2), (122, 2, 1, 122, 122, 2, 2, 1, 1),
                                   (-2, -1, 2, -2, -1, -1, -1, 2, 1)])


def test_long_chain_is_one_component(spark):
    chain = list(range(500))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(900, 901), (901, 901)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(500)} | {900: 900, 901: 900}


def test_revision_moves_only_what_changes(spark, folder):
    at = [(0.5, 0.5), (2.25, 0.5), (2.75, 0.5), (3.25, 0.5), (3.25, 0.5), (9, 9), ("x", 1)]
    source = folder(base_plate_coordinates=PLATES, st_visitor_map=[visit("a", *p) for p in at],
                    td_home_geospatial_new=[("m", "2.1", "0.1", None)])
    redrawn = spark.createDataFrame(square(1, 0.0, 0.0, 1.0) + square(2, 2.5, 0.0, 1.0) + square(3, 8.5, 8.5, 1.0),
                                    SCHEMAS["base_plate_coordinates"])
    assert rows(coverage.fence_revision_impact(spark, source, redrawn)) == Counter([
        ("st_visitor_map", 2, 0, 1), ("st_visitor_map", 0, 2, 2), ("st_visitor_map", 0, 3, 1),
        ("td_home_geospatial_new", 2, 0, 1)])
    same = spark.createDataFrame(PLATES[::-1], SCHEMAS["base_plate_coordinates"])
    assert coverage.fence_revision_impact(spark, source, same).count() == 0


def test_circles_that_touch_hold_or_miss_each_other(spark, folder):
    # Boxes of 0.06 by 0.08 degrees have circles of radius 0.05.
    def box(name, x, y, k=1):
        return [(name, str(x), str(y), 1), (name, str(round(x + 0.06 * k, 6)), str(round(y + 0.08 * k, 6)), 2)]
    cycles = box("b", 0, 0) + box("a", 0.1, 0) + box("b ", 0, 0.001) + box("far", 5, 5) + box("wide", -30, -40, 1000)
    found = coverage.cycle_overlap_pairs(spark, folder(base_consume_cycle_coordinates=cycles)).collect()
    pairs = {(r["name_a"], r["name_b"]): (round(r["center_distance"], 6), round(r["overlap_depth"], 6)) for r in found}
    assert len(found) == len(pairs) and set(pairs) == {("a", "b"), ("b", "b "), *((n, "wide") for n in ("a", "b", "b ", "far"))}
    assert pairs["a", "b"] == (0.1, 0.0) and pairs["b", "b "] == (0.001, 0.099)


def test_profile_merges_all_tables(spark, folder):
    cycles = [(n, str(x), str(y), i) for n, x in (("near", 0), ("east", 2)) for _, _, y, i in square(n, x, 0, 1)]
    found = profiles.device_profile(spark, folder(
        base_plate_coordinates=PLATES, base_consume_cycle_coordinates=cycles,
        td_home_geospatial_new=[("A", "2.5", "0.5", None), ("a", "0.5", "0.5", None), ("a", "0.6", "0.5", None), ("b", "x", "1", None)],
        td_work_geospatial_new=[("a", "9", "9", None), (ANY, "0.5", "0.5", None)],
        st_visitor_map=[visit("A", 0, 0, 3, "2024-01-02"), visit("a", 0, 0, 3, "2024-01-01"), visit("a", 0, 0, None, None),
                        visit("c", 0, 0, None, None), visit(ANY, 0, 0, 3)]))
    got = {r["mac"]: tuple(r)[1:] for r in found.collect()}
    assert got == {"a": ([1, 2], [], ["east", "near"], ["east"], 3, 1, datetime(2024, 1, 1), datetime(2024, 1, 2)),
                   "b": ([], [], [], [], 0, 0, None, None), "c": ([], [], [], [], 1, 0, None, None)}


def test_visits_by_project_and_near_home(spark, folder):
    projects = [(i, i, None, str(x), "0.5", None, None, None, None) for i, x in ((1, 0.5), (2, 2.5), (3, 9))]
    seen = [visit("a", 0.5, 0.5, 1), visit("A", 2.5, 0.5, 1), visit("b", 0.2, 0.2, 1), visit("b", 9, 9, 1), visit("b", 9, 9, 3)]
    source = folder(base_plate_coordinates=PLATES, bl_project_info=projects, st_visitor_map=seen,
                    td_home_geospatial_new=[("A", "0.1", "0.1", None), ("b", "2.1", "0.1", None)])
    assert rows(reports.project_visit_summary(spark, source)) == Counter([(1, 4, 2, 2), (3, 1, 1, 0)])
    assert rows(visits.visits_near_home(spark, source)) == Counter([(1, 3, 1), (3, 0, 0)])


def test_coverage_before_and_after_the_cascade(spark, folder):
    full, none = (2, "two", 5, "d"), (None, None, None, None)
    projects = [(1, 10, None, "0.5", "0.5", *none), (2, 20, None, "9", "9", *none)]
    deals = [(s, *fields, date(2024, 1, 1), 1.0, 1.0) for s, fields in (
        (10, none), (10, full), (10, (2, None, 5, "d")), (20, (2, None, 5, "d")), (99, none))]
    source = folder(base_plate_coordinates=PLATES, base_plate=[(1, "one", 5)], base_district=[(5, "d")],
                    bl_project_info=projects, bl_deal_info=deals)
    found = {r["table_name"]: tuple(r)[1:] for r in reports.fact_plate_coverage(spark, source).collect()}
    assert found == {"bl_deal_info": (5, 1, 3, 1), "bl_marketable_info": (0, 0, 0, 0), "bl_supply_info": (0, 0, 0, 0)}


def test_origins_of_visitors(spark, folder):
    seen = [visit(m, 0, 0, site) for site, macs in {1: "aAbc", 2: "c"}.items() for m in macs] + [visit(ANY, 0, 0, 1), visit("b", 0, 0)]
    found = audiences.project_visitor_origins(spark, folder(
        base_plate_coordinates=PLATES, st_visitor_map=seen,
        td_home_geospatial_new=[("A", "0.5", "0.5", None), ("a", "0.6", "0.5", None), ("a", "2.5", "0.5", None), ("b", "0.5", "0.5", None),
                                (ANY, "0.5", "0.5", None)],
        td_work_geospatial_new=[("B", "2.5", "0.5", None), ("c", "9", "9", None)]))
    third, most = round(1 / 3, 9), round(2 / 3, 9)
    assert rows(found) == Counter([(1, "home", 1, 2, most), (1, "home", 2, 1, third), (1, "home", 0, 1, third),
                                   (1, "work", 2, 1, third), (1, "work", 0, 2, most), (2, "home", 0, 1, 1.0), (2, "work", 0, 1, 1.0)])


def test_searches_end_after_a_pause_of_more_than_thirty_days(spark, folder):
    seen = [visit("a", 0, 0, 1, "2024-01-01T10:00"), visit("A", 0, 0, 2, "2024-01-31T10:00"), visit("a", 0, 0, 2, "2024-03-01T10:00:01"),
            visit("b", 0, 0, 1, "2024-01-05T08:00"), visit("b", 0, 0, 2, "2024-01-05T08:00"), visit("b", 0, 0, 1, "2024-01-05T09:00"),
            visit(ANY, 0, 0, 3), visit("c", 0, 0, 1, None)]
    found = audiences.site_house_searches(spark, folder(st_visitor_map=seen + seen[:2]))
    # Device a searches twice: at sites 1 and 2 with exactly 30 days between, then at site 2 one second too late.
    assert rows(found) == Counter([(1, 2, 2, 1, 0), (2, 3, 2, 2, 1)])


def test_price_index_ignores_the_mix_of_homes(spark):
    def deal(month: int, plate, room, area: float, price, district=5) -> tuple:
        return district, plate, room, date(2024, month, 9), area, price

    deals = [deal(1, 1, "2", 100.0, 200.0), deal(1, 1, None, 50.0, 500.0), deal(3, 1, " 2 ", 100.0, 220.0), deal(3, 2, "2", 10.0, 900.0),
             deal(4, 3, "2", 10.0, 10.0), deal(5, 3, "2", 30.0, 60.0), deal(5, 1, "2", 1.0, 99.0), deal(5, None, "2", 1.0, 1.0),
             deal(6, 3, "2", 1.0, float("inf")), deal(6, 3, "2", 0.0, 1.0), deal(6, 3, "2", 1.0, None), deal(6, 3, "2", float("nan"), 1.0)]
    table = spark.createDataFrame(deals, "district_id bigint, plate_id int, room_type string, deal_date date, deal_area double, deal_price double")
    want = [(5, date(2024, 1, 1), 2, 0, 100.0), (5, date(2024, 3, 1), 2, 1, 110.0), (5, date(2024, 4, 1), 1, 0, 110.0),
            (5, date(2024, 5, 1), 2, 1, 220.0)]
    assert rows(prices.price_index(table)) == Counter(want)
    assert rows(prices.price_index(table.withColumn("deal_price", 2 * F.col("deal_price")))) == Counter(want)
