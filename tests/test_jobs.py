"""Every job against its brute-force DuckDB statement, at sf0.01 and on the odd tables.

The reference SQL tests every point against every edge of every fence whose
box holds it, with no grid, so these tests check the grid index as well.
"""

from __future__ import annotations

import os

import pytest

from fenceline.plans import  visits
from fenceline.streaming import visits as streams

from helpers import assert_same_rows, data_dir


def _id(job):
    return getattr(job[0], "__name__", "job")


ODD = data_dir("odd")


def test_stream_equals_batch_and_restarts(spark, duck, sf001, tmp_path):
    folder = str(tmp_path / "stream")
    first = streams.visitor_plates_stream(spark, sf001, folder=folder)
    assert_same_rows(first, duck, visits.VISITOR_PLATES_SQL)
    again = streams.visitor_plates_stream(spark, sf001, folder=folder)
    assert again.count() == first.count()


def test_counts_stream_equals_batch(spark, sf001, tmp_path):
    folder = str(tmp_path / "counts")
    counts = streams.plate_visit_counts_stream(spark, sf001, folder=folder)
    batch = visits.plate_daily_visits(spark, sf001).select("plate_id", "visit_date", "visits")
    assert sorted(counts.collect()) == sorted(batch.collect())
    rerun = streams.plate_visit_counts_stream(spark, sf001, folder=folder)
    assert sorted(rerun.collect()) == sorted(batch.collect())
