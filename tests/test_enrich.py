"""Backfill and cascade semantics on hand-worked rows."""

from fenceline.operators import enrich
from fenceline.plans import projects as P

SCHEMA = "id bigint, plate_id int, plate_name string, district_id bigint, district_name string"


def test_backfill_join_cases(spark):
    # Made-up target rows: all null, plate name null, district null, complete, unmatched, null key.
    target = spark.createDataFrame([
        (1, None, None, None, None), (2, 9, None, 8, "y"), (3, 9, "x", None, "y"),
        (4, 9, "x", 8, "y"), (5, 9, None, 8, "y"), (None, 9, None, 8, "y"),
    ], SCHEMA)
    source = spark.createDataFrame([(k, 1, "a", 2, "b") for k in (1, 2, 3, 4)], SCHEMA)
    out = enrich.backfill_join(target, source, "id", P.PLATE_FIELDS, ["plate_id", "plate_name"],
                               changed_col="changed")
    got = {r["id"]: (tuple(r[c] for c in P.PLATE_FIELDS), r["changed"]) for r in out.collect()}
    assert got == {
        1: ((1, "a", 2, "b"), True), 2: ((1, "a", 2, "b"), True), 3: ((9, "x", None, "y"), False),
        4: ((9, "x", 8, "y"), False), 5: ((9, None, 8, "y"), False), None: ((9, None, 8, "y"), False),
    }


def test_cascade_takes_smallest_project_and_copies_nulls(spark):
    projects = spark.createDataFrame([
        (10, 100, 1, "a", 2, "b"), (11, 100, 7, "z", 7, "z"), (12, 200, None, None, None, None),
    ], "id bigint, source_project_id bigint, plate_id int, plate_name string, district_id bigint, district_name string")
    facts = spark.createDataFrame([
        (100, 9, None, 8, "y"), (100, 9, None, 8, "y"), (200, 9, "x", None, "y"),
        (200, 9, "x", 8, "y"), (None, None, None, None, None), (300, None, None, None, None),
    ], "source_project_id bigint, plate_id int, plate_name string, district_id bigint, district_name string")
    out = P.cascaded_facts(facts, projects)
    got = sorted(((r["source_project_id"] or 0, tuple(r[c] for c in P.PLATE_FIELDS)) for r in out.collect()),
                 key=repr)
    assert got == sorted([
        (100, (1, "a", 2, "b")), (100, (1, "a", 2, "b")), (200, (None, None, None, None)),
        (200, (9, "x", 8, "y")), (0, (None, None, None, None)), (300, (None, None, None, None)),
    ], key=repr)
    again = P.cascaded_facts(out, projects, changed_col="changed")
    assert again.where("changed").count() == 0


def test_typed_area_key(spark):
    df = spark.createDataFrame([("12",), ("",), ("x1",), (None,)], "k string")
    got = [tuple(r) for r in df.select(enrich.typed_area_key("k", "int"), enrich.typed_area_key("k", "string")).collect()]
    assert got == [(12, "12"), (0, ""), (0, "x1"), (0, "")]


def test_project_columns_and_incomplete_rows(spark):
    df = spark.createDataFrame([(1, None, "n"), (2, 5, "")], "id bigint, plate_id int, plate_name string")
    proj = enrich.project_columns(df, {"key": "id", "plate_id": 0, "consume_cycle": ""})
    assert proj.columns == ["key", "plate_id", "consume_cycle"]
    assert [r["id"] for r in enrich.incomplete_rows(df, ["plate_id", "plate_name"]).collect()] == [1]
