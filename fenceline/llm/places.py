"""The place of every row in its group's order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_places(rows: DataFrame, group: str, order: list[str | Column]) -> DataFrame:
    """Add ``at``, a row's place from 0 in its group by ``order``, and ``size``, the group's rows.

    ``group`` must not be null. Rows are sorted by ranges, so a group that holds most
    rows spreads over many tasks; only one count for each range and group is summed.
    Rows that tie in ``order`` get neighbouring places.
    """
    # Spark numbers rows by partition in the upper 31 bits and by place in it in the lower 33.
    ranged = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_row", 33)).checkpoint())
    counts = ranged.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("_row").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(group, "_range", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias("size"))
    return (ranged.join(starts, [group, "_range"])
            .withColumn("at", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_row", "_range", "_first", "_before"))
