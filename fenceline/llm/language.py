"""Language identification by naive Bayes over hashed character n-grams.

Every run of one to three characters is hashed into a fixed number of features.
Training counts features per language in parallel and turns the counts into a
matrix of log probabilities, which is broadcast. Scoring adds up the matrix rows
of a text's n-grams for a whole Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
# Labelled documents a language that training reads at most; they are drawn by a hash of the id.
SAMPLE = 20_000
# Smoothing count of a feature never seen in a language.
ALPHA = 0.5
UNDETERMINED = "und"
# Characters scored in one step; a longer text is a step of its own.
STEP = 1 << 18


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Lower-case letters of the first 65,536 code points; 0 for all that isn't a letter."""
    chars = (chr(i) for i in range(1 << 16))
    return np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) if c.isalpha() else 0
                     for c in (c if c.isalpha() else "\0" for c in chars)], dtype=np.uint32)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, and where each starts.

    A text starts with a gap of non-letters, so that it has characters even if it is
    empty and all its n-grams start within it; one more gap ends the last text.
    """
    gap = "\0" * (max(ORDERS) - 1)
    chars = np.frombuffer(gap.join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    far = chars >= 1 << 16
    folded = _folding()[np.where(far, 0, chars)]
    for char in np.unique(chars[far]):
        if chr(char).isalpha():
            folded[chars == char] = char
    return folded, np.cumsum([0] + [len(t) + len(gap) for t in texts])


def features(folded: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the n-gram that starts at each character, and whether it holds a letter."""
    size = max(len(folded) - order + 1, 0)
    h, any_letter = np.full(size, order, dtype=np.uint64), np.zeros(size, dtype=bool)
    for i in range(order):
        part = folded[i:i + size]
        h = (h + part) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        any_letter |= part > 0
    return (h >> np.uint64(8)).astype(np.int64) % FEATURES, any_letter


def steps(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts in groups of about ``STEP`` characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > STEP:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@dataclass
class LanguageModel:
    """Languages with their prior and feature log probabilities, one row a language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str], familiar: bool = False) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability.

        With ``familiar``, a text that resembles no learned language is undetermined.
        Its n-grams are then, on average, closer to arbitrary features than to the
        language's own ones, by more than chance explains for a text of its length.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        folded, starts = letters(texts)
        scores, total = np.tile(self.prior, (len(texts), 1)), np.zeros(len(texts))
        for order in ORDERS:
            found, counts = features(folded, order)
            total += np.add.reduceat(counts, starts[:-1], dtype=np.int64)
            for i, weights in enumerate(self.weights):
                scores[:, i] += np.add.reduceat(weights[found] * counts, starts[:-1])
        best, known = scores.argmax(1), total > 0
        if familiar:
            limit, spread = self._limits()
            reached = scores.max(1) - self.prior[best]
            known &= reached >= limit[best] * total - 3 * spread[best] * np.sqrt(total)
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, scores.max(1) / scores.sum(1), 0.0))

    def _limits(self) -> tuple[np.ndarray, np.ndarray]:
        """For each language, the least mean log probability of its texts, and the deviation of one n-gram."""
        share = np.exp(self.weights)
        own = (share * self.weights).sum(1)
        return (own + self.weights.mean(1)) / 2, np.sqrt((share * self.weights ** 2).sum(1) - own ** 2)


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES), dtype=np.int64)
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, language in zip(batch["text"].to_pylist(), batch["language"].to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, own in by_language.items():
                for group in steps(own):
                    folded, _ = letters(group)
                    for order in ORDERS:
                        found, counts = features(folded, order)
                        total[languages.index(language)] += np.bincount(found[counts], minlength=FEATURES)
        row, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(feature), pa.array(total[row, feature])],
                                         names=["language", "feature", "n"])
    return run


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
          sample: int = SAMPLE) -> LanguageModel:
    """Fit the model on about ``sample`` labelled documents of each language.

    Rows without text or language are passed over. Without any labelled row the
    model knows no language and finds every text undetermined. The number of
    languages must be small, as the matrix has 65,536 columns for each.
    """
    rows = labelled.select(F.xxhash64(F.col(id_col), F.lit("sample")).alias("draw"), F.col(text_col).alias("text"),
                           F.col(language_col).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    known = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(known)
    if not languages:
        return LanguageModel([], np.zeros(1), np.zeros((0, FEATURES)))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample / known[name]))])
    drawn = rows.where(F.pmod("draw", F.lit(1 << 20)) < F.element_at(share, F.col("language")) * (1 << 20))
    counts = (drawn.select("text", "language").mapInArrow(_count(languages), "language long, feature long, n long")
              .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    matrix = np.full((len(languages), FEATURES), ALPHA)
    matrix[counts["language"], counts["feature"]] += counts["n"]
    prior = np.array([known[name] for name in languages], dtype=float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(1, keepdims=True)))


def detected(spark: SparkSession, model: LanguageModel, text: Column, familiar: bool = False) -> Column:
    """``struct<lang_pred, score>`` for whole texts.

    ``lang_pred`` is a learned language or ``und`` for a text that is null or has
    no letter, and with ``familiar`` also for one that resembles no learned language;
    ``score`` is the posterior probability, 0 for ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for group in steps([text or "" for text in texts]):
            found, score = shared.value.predict(group, familiar)
            names += found
            scores.extend(score)
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    # Spark may evaluate a deterministic function again for each use of its result, in a worker of its own.
    return detect.asNondeterministic()(text)


def without_other_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                            language_col: str = "lang") -> DataFrame:
    """The rows whose text is in a learned language, with that language in ``language_col``.

    Texts in other scripts or of random letters go, and those without a letter. An
    unlearned language that is spelt much like a learned one can't be told from it.
    All other columns stay as they are. A model that knows no language keeps every row.
    """
    if not model.languages:
        return docs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, detected(docs.sparkSession, model, F.col(text_col), familiar=True).alias("found"))
    return rows.where(F.col("found.lang_pred") != UNDETERMINED).select(
        *[F.col("found.lang_pred").alias(c) if c == language_col else F.col("row").getField(c).alias(c)
          for c in docs.columns])


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them.

    The documents whose id's CRC-32 leaves 2 when divided by 4 are held out from training.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), detected(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")
