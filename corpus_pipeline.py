"""From raw documents to training tokens, one stage after another.

Each stage takes the documents that the last one kept and returns a DataFrame with
the same columns; the last returns tokens. Write a stage's result to a table before
the next one reads it, as several stages read their input more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.bpe import encode_decode
from fenceline.llm.language import train, without_other_languages
from fenceline.llm.mixing import mix_sources
from fenceline.llm.near_duplicates import without_near_duplicates
from fenceline.llm.personal_data import without_personal_data
from fenceline.session import checkpoint_root, fresh_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language and note the language of the others."""
    return without_other_languages(docs, train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and remove words that give it away."""
    return without_personal_data(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the shares of large and small sources together and shuffle the documents."""
    return mix_sources(docs, F.pow("documents", F.lit(0.7)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode its tokens again."""
    return encode_decode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", balance_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``.

    The result of each stage but the last is stored in a folder of this run beside the
    checkpoints, so that no stage is computed again by a later one.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/{fresh_name('pipeline')}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
