"""Find and remove personal data, and words that give it away.

Four kinds of values are found by pattern: e-mail addresses, IP addresses, payment
card numbers and phone numbers. Each distinct value is a protected entity. The
corpus then shows which words reveal one: a word that shares several different
documents, or contexts, with an entity, and most of whose documents are documents
with that entity, lets a reader infer it even when the value is gone. So does a word
of which an e-mail address is made, such as its owner's name. The information a word
t carries about an entity e is the pointwise mutual information log(p(e|t) / p(e));
compared with the information log(1 / p(e)) of the entity itself, it exceeds the
disclosure threshold when p(e|t) does. Such words are removed from every text, values
are generalised to their kind. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.slots import may_occur, used_slots
from fenceline.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# Quantifiers are possessive where a match can't end earlier: no backtracking, however long the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
WORD = r"(?<=[^\p{L}\p{N}])\p{L}++(?=[^\p{L}\p{N}])"
# Characters on either side of a value whose words are its context.
REACH = 60
# Different contexts or documents of an entity that a word must share before it counts as evidence.
SUPPORT = 3
# Samples of a text by which copies with small changes are told from different documents.
SAMPLES = 3
# Share of a word's documents that must hold the entity.
DISCLOSURE = 0.5


def matches(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<value, start, stop>>`` in characters.

    With ``keep``, only the matches whose value fulfils it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<value:string,start:int,stop:int>>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["gap"])
        stop = start + F.char_length(pair["value"])
        longer = F.concat(so_far["found"], F.array(
            F.struct(pair["value"].alias("value"), start.alias("start"), stop.alias("stop"))))
        if keep is not None:
            longer = F.when(keep(pair["value"]), longer).otherwise(so_far["found"])
        return F.struct(stop.alias("at"), longer.alias("found"))

    # The text between matches tells where each one lies.
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda x: x["found"])
    return F.when(F.size(found) > 0, spans).otherwise(nothing)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _entity(kind: str, value: Column) -> Column:
    """The same entity for all ways to write a value."""
    return F.lower(value) if kind in ("email", "ip") else F.regexp_replace(value, "[^0-9]", "")


def _values(kind: str, order: int, found: Column) -> Column:
    """The valid matches of one kind; invalid ones are dropped, not tried again."""
    return F.transform(F.filter(found, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["stop"].alias("stop"), F.lit(kind).alias("kind"),
        _entity(kind, m["value"]).alias("entity")))


def with_values(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the personal values of ``text`` by start, then kind, as ``struct<start, order, stop, kind, entity>``."""
    parts = []
    for order, kind in enumerate(KINDS):
        sign = {"email": "@", "phone": "+"}.get(kind)
        possible = F.contains(F.col(text), F.lit(sign)) if sign else F.lit(True)
        df = df.withColumn(part := f"{out}_{kind}", F.when(possible, matches(F.col(text), PATTERNS[kind])))
        parts.append(F.coalesce(_values(kind, order, F.col(part)),
                                F.array().cast("array<struct<start:int,order:int,stop:int,kind:string,entity:string>>")))
    return df.withColumn(out, F.array_sort(F.concat(*parts))).drop(*[f"{out}_{kind}" for kind in KINDS])


def _padded(text: str) -> Column:
    """A blank on either side lets the first and the last word of a text have a border."""
    return F.concat(F.lit(" "), F.col(text), F.lit(" "))


def _words(text: str) -> Column:
    return F.regexp_extract_all(_padded(text), F.lit(WORD), F.lit(0))


def _terms(text: str) -> Column:
    """The distinct lower-cased words of a text."""
    return F.array_distinct(F.transform(F.array_distinct(_words(text)), F.lower))


def _contexts(found: DataFrame) -> DataFrame:
    """One row for each word near a value: ``entity, context, term``."""
    near = found.select("text", "values", F.explode("values").alias("value")).select(
        "values", _name(F.col("value")).alias("entity"),
        F.greatest(F.col("value.start") - REACH, F.lit(0)).alias("from"),
        F.expr(f"""substring(' ' || text || ' ', greatest(value.start - {REACH}, 0) + 1,
                             value.stop - greatest(value.start - {REACH}, 0) + {REACH} + 2)""").alias("window"))
    words = near.withColumn("word", F.explode(matches(F.col("window"), WORD))).select(
        "values", "entity", F.xxhash64("window").alias("context"), F.lower("word.value").alias("term"),
        (F.col("from") + F.col("word.start") - 1).alias("start"), (F.col("from") + F.col("word.stop") - 1).alias("stop"))
    return words.where(~F.exists("values", lambda v: (v["start"] < F.col("stop")) & (v["stop"] > F.col("start")))).select("entity", "context", "term")


def _name(value: Column) -> Column:
    return F.concat(value["kind"], F.lit(":"), value["entity"])


def _samples(text: str) -> list[Column]:
    """Run of five words with the smallest hash, for several hashes: mostly equal in copies with small changes."""
    words = F.split(F.lower(F.col(text)), r"\s+")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 5)))
    return [F.array_min(F.transform(runs, lambda h, k=k: F.xxhash64(h, F.lit(k)))).alias(f"sample{k}") for k in range(SAMPLES)]


def _name_parts(found: DataFrame) -> DataFrame:
    """``(entity, term, joint)`` for each word that an e-mail address has before its ``@``."""
    name = F.substring_index(F.col("value.entity"), "@", 1)
    return (found.select("key", F.explode("values").alias("value")).where("value.kind = 'email'")
            .select("key", _name(F.col("value")).alias("entity"),
                    F.explode(F.regexp_extract_all(name, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("term"))
            .groupBy("entity", "term").agg(F.count_distinct("key").alias("joint")))


def disclosing_terms(found: DataFrame, texts: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """``term`` for each word that reveals an entity.

    A word and an entity meet wherever both are in one text, however far apart.
    Equal contexts count once, and so do documents that are copies of one text but
    for small changes: they are no evidence.
    """
    values = found.select("key", F.explode("values").alias("value")).select("key", _name(F.col("value")).alias("entity"))
    # An entity with fewer values has too few contexts and documents.
    common = values.groupBy("entity").agg(F.count("key").alias("n")).where(F.col("n") >= support).select("entity")
    holders = values.join(common, "entity").groupBy("key").agg(F.collect_set("entity").alias("entities"))
    met = (holders.join(found.select("key", "text"), "key").select("entities", _terms("text").alias("terms"), *_samples("text"))
           .withColumn("term", F.explode("terms")).withColumn("entity", F.explode("entities")))
    joint = met.groupBy("entity", "term").agg(
        F.count("term").alias("joint"), F.least(*[F.count_distinct(f"sample{k}") for k in range(SAMPLES)]).alias("different"))
    near = (_contexts(found).groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"))
            .where(F.col("contexts") >= support))
    joint = joint.join(near, ["entity", "term"], "left").where((F.col("different") >= support) | F.col("contexts").isNotNull())
    joint = joint.select("entity", "term", "joint").union(_name_parts(found))
    spread = texts.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("term").alias("documents"))
    return joint.join(spread, "term").where(F.col("joint") >= disclosure * F.col("documents")).select("term").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(id, version, spans)`` for texts that hold personal data or words that reveal it.

    ``spans`` are ``struct<start, order, stop, kind>`` sorted by start, then kind;
    disclosing words have the kind ``term``. ``version`` is the text's hash: rows with
    equal id and text have one result. Null and empty texts hold nothing.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    key = F.struct("id", F.xxhash64("text").alias("version")).alias("key")
    found = (with_values(texts, "text", "values").where(F.size("values") > 0)
             .withColumn("key", key).dropDuplicates(["key"]).checkpoint())
    terms = disclosing_terms(found, texts, support, disclosure).checkpoint()
    # Only texts that hold such a word are searched for its places.
    holders = (texts.select(key, F.explode(_words("text")).alias("word")).select("key", F.lower("word").alias("term"))
               .where(may_occur(used_slots(terms, "term"), "term")).join(terms, "term", "left_semi")
               .groupBy("key").agg(F.collect_set("term").alias("held")).checkpoint())
    places = F.transform(matches(_padded("text"), WORD, lambda w: F.array_contains("held", F.lower(w))), lambda w: F.struct(
        (w["start"] - 1).alias("start"), F.lit(len(KINDS)).alias("order"), (w["stop"] - 1).alias("stop"), F.lit("term").alias("kind")))
    revealed = (texts.select(key, "text").where(may_occur(used_slots(holders, "key"), "key")).join(holders, "key")
                .select("key", places.alias("terms")).dropDuplicates(["key"]))
    own = F.transform("values", lambda v: F.struct(v["start"].alias("start"), v["order"].alias("order"),
                                                   v["stop"].alias("stop"), v["kind"].alias("kind")))
    nothing = F.array().cast("array<struct<start:int,order:int,stop:int,kind:string>>")
    both = found.select("key", own.alias("own")).join(revealed, "key", "full").select(
        "key", F.coalesce("own", nothing).alias("own"), F.coalesce("terms", nothing).alias("terms"))
    # Words within a value go with it.
    outside = F.filter("terms", lambda t: ~F.exists("own", lambda v: (v["start"] < t["stop"]) & (v["stop"] > t["start"])))
    return (both.select("key.id", "key.version", F.array_sort(F.concat("own", outside)).alias("spans"))
            .where(F.size("spans") > 0))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with values replaced by their kind, as in ``<EMAIL>``, and disclosing words removed.

    All columns stay; texts with neither stay as they are, null included.
    """
    names = docs.columns
    found = find_personal_data(docs, id_col, text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(id_col).alias("own_id"),
                       F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("own_version"))
    joined = rows.join(found, rows["own_id"].eqNullSafe(found["id"]) & (F.col("own_version") == F.col("version")), "left")
    cleaned = F.expr("""
        CASE WHEN spans IS NULL THEN text ELSE aggregate(spans, named_struct('at', 0, 'out', ''), (a, s) -> named_struct(
            'at', greatest(a.at, s.stop),
            'out', CASE WHEN s.start < a.at THEN a.out ELSE a.out || substring(text, a.at + 1, s.start - a.at)
                        || CASE WHEN s.kind = 'term' THEN '' ELSE '<' || upper(s.kind) || '>' END END),
            a -> a.out || substring(text, a.at + 1)) END""")
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names])


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Spans of personal data in all ``documents``, with counts by kind and a digest of the pattern matches."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = find_personal_data(docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("own_version"))
    joined = rows.join(found, (F.col("doc_id") == F.col("id")) & (F.col("own_version") == F.col("version")), "left")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,order:int,stop:int,kind:string>>"))
    joined = joined.select("doc_id", spans.alias("spans"))
    return joined.select(
        "doc_id", *[F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
