"""Readers and writers: merged schemas, staged publishing, routed writes, text fences."""

from __future__ import annotations

from pyspark.sql import functions as F

from fenceline.operators import fences as fence_ops
from fenceline.sources.sinks import sink_routed, sink_staged_publish, sink_table_overwrite
from fenceline.sources.tables import load, scan_merged_schema

from helpers import data_dir


def test_merged_schema_union_of_columns(spark, tmp_path):
    folder = str(tmp_path / "mixed")
    spark.createDataFrame([(1, "a")], "id bigint, city string").write.mode("append").parquet(folder)
    spark.createDataFrame([(2, 7)], "id bigint, plate_id int").write.mode("append").parquet(folder)
    spark.createDataFrame([(3, "c", 9), (3, "c", 9)], "id bigint, city string, plate_id int") \
        .write.mode("append").parquet(folder)
    rows = sorted(tuple(r) for r in scan_merged_schema(spark, folder).select("id", "city", "plate_id").collect())
    assert rows == [(1, "a", None), (2, None, 7), (3, "c", 9), (3, "c", 9)]


def test_staged_publish_over_its_own_source(spark):
    spark.createDataFrame([(1, None), (2, "b")], "id bigint, v string").write.mode("overwrite") \
        .saveAsTable("publish_target")
    target = spark.table("publish_target")
    new = target.withColumn("v", F.coalesce("v", F.lit("filled")))
    out = sink_staged_publish(new, "publish_target", "publish_target__staging")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "filled"), (2, "b")]
    assert spark.table("publish_target__staging").count() == 2
    again = sink_staged_publish(spark.table("publish_target"), "publish_target", "publish_target__staging")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "filled"), (2, "b")]


def test_failed_publish_keeps_previous_rows(spark):
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.mode("overwrite").saveAsTable("keep_target")
    bad = spark.table("keep_target").withColumn("v", F.raise_error(F.lit("made-up failure for the test")))
    try:
        sink_staged_publish(bad, "keep_target", "keep_target__staging")
    except Exception:
        pass
    assert [tuple(r) for r in spark.table("keep_target").collect()] == [(1, "a")]


def test_routed_sink_catalog_and_overwrite(spark):
    rows = load(spark, data_dir("sf0.001"), "td_geo_info_final").select("mac", "type")
    first = sink_routed(rows.limit(5), "routed_test")
    assert first.count() == 5
    second = sink_routed(rows, "routed_test")
    assert second.count() == rows.count()
    assert sink_table_overwrite(rows.limit(1), "routed_test").count() == 1


def test_fences_from_text_law(spark):
    # Made-up polygon texts: trailing ';', a third ordinate, padding, an empty item.
    texts = spark.createDataFrame([
        (1, "121.1,31.1;121.2,31.1; 121.2 , 31.2 ;121.1,31.2;"),
        (2, "121.3,31.3,0;121.4,31.3,0;;121.35,31.4,0"),
    ], "plate_id int, text string")
    verts = fence_ops.fences_from_text(texts, "plate_id", "text")
    rows = sorted(tuple(r) for r in verts.collect())
    assert [(r[0], r[1]) for r in rows] == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3)]
    assert str(rows[2][2]) == "121.2000000" and str(rows[6][3]) == "31.4000000"
    from_text = fence_ops.fence_table(fence_ops.vertices(verts, "plate_id", "lng", "lat"))
    direct = spark.createDataFrame(
        [(1, 1, "121.1", "31.1"), (1, 2, "121.2", "31.1"), (1, 3, "121.2", "31.2"), (1, 4, "121.1", "31.2"),
         (2, 1, "121.3", "31.3"), (2, 2, "121.4", "31.3"), (2, 3, "121.35", "31.4")],
        "plate_id int, sort_id int, lng string, lat string")
    expected = fence_ops.fence_table(fence_ops.vertices(direct, "plate_id", "lng", "lat"))
    assert sorted(tuple(r) for r in from_text.select("key", "ring").collect()) == \
        sorted(tuple(r) for r in expected.select("key", "ring").collect())


def test_bad_vertex_fails_naming_its_fence(spark):
    df = spark.createDataFrame([("mall", "121.1", "31.1", 1), ("mall", "n/a", "31.2", 2)],
                               "name string, lng string, lat string, sort_id int")
    try:
        fence_ops.cycle_fences(df).collect()
    except Exception as err:
        assert "mall" in str(err)
    else:
        raise AssertionError("an invalid vertex must fail the job")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_keeps_partitions_and_format(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, kind string")
    new = spark.createDataFrame([(3, "c"), (4, "007")], "id bigint, kind string")
    old.write.partitionBy("kind").saveAsTable("by_kind")
    assert _rows(sink_table_overwrite(new, "by_kind")) == _rows(new)
    assert [c.name for c in spark.catalog.listColumns("by_kind") if c.isPartition] == ["kind"]
    old.write.format("json").saveAsTable("as_json")
    assert _rows(sink_table_overwrite(new, "as_json").select("id", "kind")) == _rows(new)
    old.write.saveAsTable("other_columns")
    assert _rows(sink_table_overwrite(new.withColumn("more", F.lit(1)), "other_columns")) == [(3, "c", 1), (4, "007", 1)]


def test_publish_into_partitioned_table_takes_effect(spark):
    spark.createDataFrame([(1, None, "x"), (2, "b", "y")], "id bigint, v string, part string") \
        .write.partitionBy("part").saveAsTable("published_parts")
    filled = spark.table("published_parts").withColumn("v", F.coalesce("v", F.lit("filled")))
    out = sink_staged_publish(filled, "published_parts", "published_parts__staging")
    assert _rows(out) == [(1, "filled", "x"), (2, "b", "y")]
    bad = out.withColumn("v", F.raise_error(F.lit("made-up failure for the test")))
    try:
        sink_staged_publish(bad, "published_parts", "published_parts__staging")
    except Exception:
        pass
    assert _rows(spark.table("published_parts")) == [(1, "filled", "x"), (2, "b", "y")]
