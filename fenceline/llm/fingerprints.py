"""Document fingerprints that keep every shingle hash below a fixed threshold.

Which hashes a fingerprint keeps depends on the hash alone, so its size follows
the text's length, fingerprints of parts merge into that of the whole, and the
share of a short text contained in a long one can be read off two fingerprints.
Texts with few hashes below the threshold keep their smallest ones instead, up to
a fixed number; two fingerprints are compared below the lower of their limits.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.session import checkpoint_root

# One hash in 4 is kept: hashes are signed 64-bit numbers, so the smallest 2^62 of them.
# A text of n runs has none to compare with a long text's with probability (3/4)^n: 0.3 % at 20 runs.
LIMIT = -(1 << 63) + (1 << 62)
# A shorter text keeps at least this many of its smallest hashes.
LEAST = 16
NO_LIMIT = (1 << 63) - 1
# Stands for a missing id.
NO_ID = -(1 << 63)


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: ``struct<hashes, limit>`` over runs of five lower-cased words of ``text``.

    A text of fewer words has its whole word sequence as one run; a null, empty or
    blank one has no hashes.
    """
    w, s, low = f"{out}_words", f"{out}_runs", f"{out}_low"
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), lambda x: x != "")
    return (df.withColumn(w, F.transform(words, lambda x: F.xxhash64(x)))
            .withColumn(s, F.expr(f"""
                CASE WHEN size({w}) >= 5 THEN transform(sequence(0, size({w}) - 5), i ->
                         xxhash64(get({w}, i), get({w}, i + 1), get({w}, i + 2), get({w}, i + 3), get({w}, i + 4)))
                     WHEN size({w}) > 0 THEN array(xxhash64({w})) ELSE array() END"""))
            .withColumn(low, F.array_sort(F.array_distinct(F.filter(s, lambda h: h < LIMIT))))
            .withColumn(low, F.expr(f"""
                CASE WHEN size({low}) >= {LEAST} THEN {low}
                     ELSE slice(array_sort(array_distinct({s})), 1, {LEAST}) END"""))
            .withColumn(out, F.expr(f"""
                named_struct('hashes', {low}, 'limit', CASE WHEN size({low}) < {LEAST} THEN {NO_LIMIT}
                             ELSE greatest({LIMIT}, element_at({low}, -1)) END)"""))
            .drop(w, s, low))


def containment(a: str, b: str) -> Column:
    """Estimated share of the smaller text's runs that the other holds; 1 if both are empty, 0 if one is."""
    return F.expr(f"""
        CASE WHEN size({a}.hashes) = 0 AND size({b}.hashes) = 0 THEN 1D
             WHEN size({a}.hashes) = 0 OR size({b}.hashes) = 0 THEN 0D
             ELSE coalesce(size(array_intersect(filter({a}.hashes, h -> h <= {b}.limit), {b}.hashes))
                  / nullif(least(size(filter({a}.hashes, h -> h <= {b}.limit)),
                                 size(filter({b}.hashes, h -> h <= {a}.limit))), 0), 0D) END""")


def as_text(fingerprint: str) -> Column:
    """The kept hashes as hexadecimal numbers joined by blanks."""
    return F.array_join(F.transform(f"{fingerprint}.hashes", lambda h: F.hex(h)), " ")


def following_ids(ids: DataFrame) -> DataFrame:
    """``(id, next_id)``: the next smaller id, and for the smallest the largest.

    Ids are sorted by ranges; only one row a range takes part in joining the ranges.
    """
    ranged = ids.distinct().repartitionByRange("id").withColumn("part", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("part").agg(F.max("id").alias("top"))
    before = F.lag("top").over(Window.orderBy("top"))
    ends = ends.select("part", F.coalesce(before, F.max("top").over(Window.partitionBy())).alias("below"))
    own = F.lag("id").over(Window.partitionBy("part").orderBy("id"))
    return (ranged.withColumn("own", own).join(ends, "part")
            .select("id", F.coalesce("own", "below").alias("next_id")))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited form of it, and compare them.

    The edited form replaces the last third of the characters by as many from the
    start of the next document in falling order of ids; the last one is followed by
    the first. A null text counts as empty. Rows that repeat an id share one next
    document; if that id is repeated, the text with the smallest hash stands for
    it. A row without an id has no next document and ``near_next`` 0. Other columns
    are left out.
    """
    checkpoint_root(docs.sparkSession)
    # Both joins with texts read the same two columns by a key that is never null, so Spark shuffles texts once.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lengths = texts.groupBy("id").agg(F.max(F.char_length("text")).alias("n_chars")).checkpoint()
    following = following_ids(lengths.where(F.col("id") != NO_ID).select("id"))
    # What the next document must hand over: its fingerprint, and as many characters as the edited text takes.
    wanted = lengths.join(following, "id").select(F.col("id").alias("before"), F.col("next_id").alias("id"),
                                                  F.expr("n_chars div 3").cast("int").alias("taken"))
    handed = (with_fingerprint(texts.join(wanted, "id"), "text", "next")
              .select(F.col("before").alias("id"), F.xxhash64("text").alias("version"),
                      F.struct(F.expr("left(text, taken)").alias("start"), "next").alias("handed"))
              .groupBy("id").agg(F.min_by("handed", "version").alias("handed")))
    edited = texts.join(handed, "id", "left").select(
        "id", "text", F.char_length("text").cast("long").alias("n_chars"), F.col("handed.next").alias("next"), F.expr("""
        left(text, cast(char_length(text) - char_length(text) div 3 AS int))
        || left(coalesce(handed.start, ''), cast(char_length(text) div 3 AS int))""").alias("edited"))
    both = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "other")
    return both.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text("own").alias("fingerprint"), as_text("other").alias("edited_fingerprint"),
                       containment("own", "other").alias("near_edited"),
                       F.coalesce(containment("own", "next"), F.lit(0.0)).alias("near_next"))


def fingerprint_report(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts, with likenesses."""
    return compare_edited(spark.read.parquet(f"{source}/documents.parquet"))
