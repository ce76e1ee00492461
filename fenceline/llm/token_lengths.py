"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.bpe import token_counts
from fenceline.session import checkpoint_root

# Lengths are summed in blocks of this many, so no window covers the whole histogram.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Documents and running totals for each length that occurs.

    For a context limit of ``n_tokens``: ``documents`` have exactly that length,
    ``longer_documents`` exceed it, ``kept_tokens`` remain when longer documents are
    cut there, ``lost_tokens`` go, and ``share_fitting`` of all documents fit whole
    (the smallest length whose share reaches q is the q-quantile). A null length is
    left out; no rows give an empty result.
    """
    checkpoint_root(lengths.sparkSession)
    counts = (lengths.select(F.col(length).alias("n_tokens")).where("n_tokens IS NOT NULL")
              .groupBy("n_tokens").agg(F.count("n_tokens").alias("documents"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).checkpoint())
    return lengths.sparkSession.sql("""
        WITH blocks AS (
            SELECT block, sum(documents) AS documents, sum(documents * n_tokens) AS tokens
            FROM {counts} GROUP BY block),
        later AS (
            SELECT block,
                   coalesce(sum(documents) OVER (ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                       AS later_documents,
                   coalesce(sum(tokens) OVER (ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                       AS later_tokens,
                   sum(documents) OVER () AS all_documents, sum(tokens) OVER () AS all_tokens
            FROM blocks),
        suffix AS (
            SELECT c.n_tokens, c.documents, all_documents, all_tokens,
                   later_documents + (sum(c.documents) OVER w) - c.documents AS longer_documents,
                   later_tokens + (sum(c.documents * c.n_tokens) OVER w) - c.documents * c.n_tokens AS longer_tokens
            FROM {counts} c JOIN later USING (block)
            WINDOW w AS (PARTITION BY c.block ORDER BY c.n_tokens DESC))
        SELECT n_tokens, documents, longer_documents,
               all_tokens - longer_tokens + longer_documents * n_tokens AS kept_tokens,
               longer_tokens - longer_documents * n_tokens AS lost_tokens,
               1 - longer_documents / all_documents AS share_fitting
        FROM suffix""", counts=counts)


def token_length_report(spark: SparkSession, source: str) -> DataFrame:
    """Token length histogram of the whole ``documents`` table."""
    return length_histogram(token_counts(spark.read.parquet(f"{source}/documents.parquet")))
