"""Jobs read their inputs as they are when the job runs, and only those."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fenceline.plans import devices, reports
from fenceline.streaming.visits import plate_visit_counts_stream, stream_table

from helpers import data_dir


def test_lookup_follows_replaced_fences(spark, tmp_path):
    for table in ("td_home_geospatial_new", "base_plate_coordinates"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet")
    before = {r["plate_id"] for r in devices.home_plates(spark, str(tmp_path)).select("plate_id").distinct().collect()}
    fences = pq.read_table(tmp_path / "base_plate_coordinates.parquet")
    moved = fences.to_pandas()
    moved["plate_id"] += 100_000
    moved.astype({"plate_id": "int32"}).to_parquet(tmp_path / "base_plate_coordinates.parquet", index=False)
    after = {r["plate_id"] for r in devices.home_plates(spark, str(tmp_path)).select("plate_id").distinct().collect()}
    assert after == {p + 100_000 if p else 0 for p in before}


def test_stream_reads_only_its_own_table(spark, tmp_path):
    source = data_dir("sf0.001")
    for table in ("base_plate_coordinates", "st_visitor_map"):
        shutil.copyfile(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    shutil.copyfile(f"{source}/st_visitor_map.parquet", tmp_path / "st_visitor_map.parquet.bak")
    assert stream_table(spark, str(tmp_path), "st_visitor_map").isStreaming
    alone = plate_visit_counts_stream(spark, source, str(tmp_path / "a")).agg(F.sum("visits")).first()[0]
    beside = plate_visit_counts_stream(spark, str(tmp_path), str(tmp_path / "b")).agg(F.sum("visits")).first()[0]
    again = plate_visit_counts_stream(spark, str(tmp_path), str(tmp_path / "b")).agg(F.sum("visits")).first()[0]
    assert alone == beside == again


def test_reports_cover_empty_tables_and_zero_areas(spark, tmp_path):
    source = data_dir("sf0.001")
    for table in ("bl_project_info", "bl_deal_info", "bl_marketable_info", "bl_supply_info", "base_plate",
                  "base_district", "base_plate_coordinates"):
        shutil.copyfile(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    supply = pq.read_table(tmp_path / "bl_supply_info.parquet")
    pq.write_table(supply.slice(0, 0), tmp_path / "bl_supply_info.parquet")
    deals = pq.read_table(tmp_path / "bl_deal_info.parquet").to_pandas()
    deals["deal_area"] = 0.0
    deals.to_parquet(tmp_path / "bl_deal_info.parquet", index=False)
    for report in (reports.orphan_facts, reports.fact_plate_coverage):
        rows = {r["table_name"]: r["rows"] for r in report(spark, str(tmp_path)).collect()}
        assert len(rows) == 3 and rows["bl_supply_info"] == 0
    assert reports.plate_deal_summary(spark, str(tmp_path)).where("unit_price IS NOT NULL").count() == 0
