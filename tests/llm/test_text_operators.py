"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fenceline.llm import (bpe, exact_search, fingerprints, language, mixing, near_duplicates, personal_data,
                           repeated_passages, sharding, token_lengths)
from fenceline.llm.hashing import word_hashes

RANDOM = random.Random(5)
SYLLABLES = ["ba", "do", "ki", "lu", "mer", "não", "pf", "st", "ß", "中"]


def words(n: int) -> list[str]:
    return ["".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 4))) for _ in range(n)]


BASE = words(120)
EDITED = [*BASE[:60], "changed", *BASE[61:]]
TEXTS = [None, "", "   \n", "one", "two words", " ".join(BASE), " ".join(BASE), " ".join(EDITED), " ".join(BASE).upper(),
         " ".join(words(40) + BASE[20:70] + words(30)), " ".join(words(9000)), "x" * 5000, "ab" * 300,
         "Mail a.b@c-d.org, call +1 (234) 555-0199, pay 4111 1111 1111 1111, from 10.0.0.255 or 300.1.1.1.",
         "a@b.c_d@e.f 1.2.3.4.5 " + "1 " * 4000]
SCHEMA = "doc_id long, text string, lang string, source string, id string, bands string, row int, version int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with extra columns whose names the operators use inside."""
    rows = [(i * 3, t, "aa" if i % 2 else None, None if i % 5 == 0 else f"s{i % 2}", "x", None, i, None)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "tokens": bpe.encode_decode, "digests": bpe.encoding_digests, "duplicates": near_duplicates.near_duplicates,
    "kept": near_duplicates.without_near_duplicates, "edited": fingerprints.compare_edited,
    "clean": personal_data.without_personal_data, "passages": repeated_passages.without_repeated_passages,
    "mixed": lambda d: mixing.mix_sources(d, F.lit(1)),
    "lengths": lambda d: token_lengths.length_histogram(bpe.token_counts(d)),
    "languages": lambda d: language.without_other_languages(d, language.train(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_repeated_and_missing_ids(spark, docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    out = OPERATORS[name](odd).collect()
    if name in ("tokens", "digests", "duplicates", "edited", "clean", "passages"):
        assert len(out) == 3 * len(TEXTS)


def test_bpe_equals_reference_library_and_round_trips(docs):
    ranks = bpe.parse_ranks(bpe.read_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_decode(docs).collect():
        text = TEXTS[row["doc_id"] // 3] or ""
        assert row["decoded"] == text and row["tokens"] == library.encode_ordinary(text)


def test_bpe_splits_new_characters_as_the_reference_library():
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.read_ranks()),
                                special_tokens={})
    own, rng = bpe.codec(bpe.read_ranks()), random.Random(8)
    kinds = ["\U00033000\U000323B0\u088F\uA7CE", "\U00011DE1\U00012480", "中文é a1!  \n"]
    for _ in range(500):
        text = "".join(rng.choice(rng.choice(kinds)) for _ in range(12))
        assert own.encode(text) == library.encode_ordinary(text)


def test_long_words_built_to_collide_are_different_words():
    # Two words of 1,024 letters whose polynomial hashes modulo 2^64 are equal for every odd base.
    parity = [bin(i).count("1") % 2 for i in range(1024)]
    pair = ["".join("ab"[p ^ flip] for p in parity) for flip in (0, 1)]
    hashes, starts = word_hashes(pa.array([*pair, f"x {pair[0].upper()}"]))
    assert list(starts) == [0, 1, 2, 4] and hashes[0] != hashes[1] and hashes[0] == hashes[3]


def test_one_near_duplicate_stays_without_usable_ids(spark):
    text, other = " ".join(BASE), " ".join(words(80))
    rows = [(None, text, 1), (None, text, 2), (7, text, 3), (7, text, 4), (7, other, 5), (None, " ".join(EDITED), 6),
            (None, None, 7), (None, None, 8), (8, " ", 9), (8, " ", 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    kept = {r["key"] for r in near_duplicates.without_near_duplicates(table).collect()}
    assert {5, 7, 8, 9, 10} <= kept and len(kept) == 6


def test_near_duplicates_equal_brute_force(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i * 3] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    for row in near_duplicates.near_duplicates(docs).collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


def test_repeated_passages_equal_brute_force(docs):
    raw = {i * 3: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen: dict[bytes, int] = {}
    for text in raw.values():
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    for row in repeated_passages.without_repeated_passages(docs).collect():
        text = raw[row["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(row["kept"]) == bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_personal_data_and_disclosing_terms(spark, docs):
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert clean[39] == "Mail <EMAIL>, call <PHONE>, pay <CARD>, from <IP> or 300.1.1.1."
    assert clean[42].startswith("<EMAIL>_d@e.f <IP>.5") or clean[42].startswith("<EMAIL><EMAIL> <IP>.5")
    assert clean[0] is None and clean[30] == TEXTS[10]
    # Made-up corpus in which one rare word goes with one address, and a common one doesn't.
    rows = [(i, f"{' '.join(words(12))} the zorblat wrote from z@example.com {' '.join(words(12))}") for i in range(5)]
    rows += [(i, f"the {' '.join(words(20))}") for i in range(5, 40)]
    found = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.where("doc_id < 5").collect():
        assert "zorblat" not in row["text"] and " the " in row["text"] and "<EMAIL>" in row["text"]


def test_short_texts_are_found_in_a_long_one(spark):
    long = [f"w{i}" for i in range(3000)]
    rows = [(" ".join(long[i:i + 24]), " ".join(long)) for i in range(0, 2900, 29)]
    table = fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x")
    table = fingerprints.with_fingerprint(table, "b", "y").select(fingerprints.containment("x", "y").alias("share"))
    assert sum(r["share"] == 1 for r in table.collect()) >= 97


def test_disclosing_words_go_wherever_they_are(spark):
    # Made-up corpus: a name in the heading, its address in the footer, and the name alone in one more text.
    rows = [(i, f"Zorblat reports {' '.join(words(60))} Contact our office in the usual way, by day or night, on paper"
                f" or else by a short message to z@example.com") for i in range(4)]
    rows += [(4, f"{' '.join(words(20))} zorblat."), (5, f"reports {' '.join(words(20))}")]
    rows += [(i, f"reports {' '.join(words(20))}") for i in range(6, 12)]
    # Copies with one changed word are no evidence for the words they share.
    copied = words(200)
    rows += [(i, " ".join(["Quombert", *copied[:i], "other", *copied[i + 1:], "q@example.com"])) for i in range(100, 103)]
    found = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in found.collect()}
    assert not any("zorblat" in text.lower() for text in clean.values())
    assert clean[0].startswith(" reports ") and clean[4].endswith(" .") and clean[5].startswith("reports ")
    assert all(clean[i].startswith("Quombert ") and clean[i].endswith("<EMAIL>") for i in range(100, 103))


def test_names_in_addresses_go_from_all_texts(spark):
    # Made-up corpus with one address a text, whose owner is named in that text and in one more.
    owners = ["zorblat", "quombert", "fendrik", "ilvaska", "ormunde"]
    rows = [(i, f"Common words by {name.title()} here. Write to {name}.office@example{i}.com or call") for i, name in enumerate(owners)]
    rows += [(10 + i, f"Later {name.title()} used common words in the office") for i, name in enumerate(owners)]
    found = personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in found.collect()}
    assert all(clean[i] == "Common words by  here. Write to <EMAIL> or call" for i in range(5))
    assert all(clean[10 + i] == "Later  used common words in the office" for i in range(5))


def test_exact_top_k_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [])]
    vectors = exact_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = exact_search.exact_top_k(vectors, vectors.where("id % 50 = 0"), 7).orderBy("query_id", "rank").collect()
    table = np.array([r[1] for r in rows[:300]]) * 1024
    want = [(q, rank + 1, int(i), int(table[i] @ table[q])) for q in range(0, 300, 50) for rank, i in enumerate(
        sorted((i for i in range(300) if i != q), key=lambda i: (-(table[i] @ table[q]), i))[:7])]
    assert [tuple(r) for r in got] == want


def test_shards_are_even_and_map_changes_little(spark, docs, tmp_path):
    path = str(tmp_path / "map")
    for shards, version in ((3, 1), (4, 2)):
        rows = sharding.shard_records(docs, shards, path).collect()
        assert {r["map_version"] for r in rows} == {version}
        assert sharding.shard_records(docs, shards, str(tmp_path / f"typed{version}")).schema["shard"].dataType.simpleString() == "int"
        for shard in {r["shard"] for r in rows}:
            own = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert own == list(range(len(own)))
    sizes = {s: 50 + s % 7 for s in range(sharding.VIRTUAL_SLOTS)}
    first = sharding.edit_map({}, sizes, 8)
    held = [sum(sizes[s] for s, shard in first.items() if shard == k) for k in range(8)]
    grown = sharding.edit_map(first, sizes, 9)
    moved = [s for s in first if first[s] != grown[s]]
    assert max(held) - min(held) <= 50 and len(moved) < 500 and sum(grown[s] == 8 for s in moved) > 0.9 * len(moved)


def test_length_histogram_totals(spark):
    lengths = [0, 3, 3, 5, 1500, 4000, None]
    rows = token_lengths.length_histogram(spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).collect()
    real = [x for x in lengths if x is not None]
    for r in rows:
        limit = r["n_tokens"]
        assert r["kept_tokens"] == sum(min(x, limit) for x in real)
        assert r["lost_tokens"] == sum(max(x - limit, 0) for x in real)
        assert r["longer_documents"] == sum(x > limit for x in real)


def test_mixture_reaches_target_shares(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id < 4000 THEN 'big' ELSE 'small' END AS source")
    mixed = mixing.mix_sources(rows, F.lit(1), seed=4)
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 3000) < 250 for n in count.values())
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(rows.repartition(7), F.lit(1), seed=4).collect())


def test_language_model_on_held_out_texts(spark):
    kinds = {"aa": "kalu mira toné", "bb": "schru pfelt wöng"}
    rows = [(i, " ".join(RANDOM.choices(kinds[k].split(), k=RANDOM.randint(1, 30))), k) for i in range(200) for k in kinds]
    table = spark.createDataFrame(rows + [(1, None, "aa"), (2, "123 !", "bb")], "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 100"))
    names, scores = model.predict([r[1] for r in rows if r[0] >= 100] + ["", "4 5"])
    assert names == [r[2] for r in rows if r[0] >= 100] + ["und", "und"] and scores.min() >= 0 and scores.max() <= 1


def test_mixture_draws_rows_without_id_one_by_one(spark):
    rows = spark.range(3000).selectExpr("CAST(NULL AS long) AS doc_id", "concat('text ', id) AS text", "'s' AS source")
    drawn = {r["text"]: r["count"] for r in mixing.mix_sources(rows, F.lit(1)).groupBy("text").count().collect()}
    # A Poisson count of mean 1 is 0 for 36.8 % of the rows and above 1 for 26.4 %.
    assert abs(len(drawn) / 3000 - 0.632) < 0.04 and abs(sum(n > 1 for n in drawn.values()) / 3000 - 0.264) < 0.04


def test_texts_in_unlearned_languages_go(spark):
    english = "the weather report says that it will rain in the north and stay dry for the rest of the day".split()
    german = "der Wetterbericht sagt dass es im Norden regnen wird und sonst den ganzen Tag trocken bleibt".split()
    rows = [(i, " ".join(RANDOM.choices(w, k=20)), k) for i in range(200) for w, k in ((english, "en"), (german, "de"))]
    odd = [(900, "Завтра на севере ожидается дождь, в остальных районах сухо", None), (901, None, "en"), (902, "17", "en"),
           (903, "the rain", None), (904, "dry", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in language.without_other_languages(table, language.train(table)).collect()}
    assert set(found) == {*range(200), 903, 904} and found[903] == "en"
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert language.without_other_languages(unlabelled, language.train(unlabelled)).count() == len(rows + odd)


@pytest.mark.parametrize("last", [None, "", "mira"])
def test_language_of_a_text_does_not_depend_on_its_neighbours(spark, last):
    rows = [(i, t, k) for i in range(20) for t, k in (("kalu mira", "aa"), ("schru pfelt", "bb"))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["k", "schru", None, "u", "pfelt", last]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = table.select("doc_id", language.detected(spark, model, F.col("text")).alias("found")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        (name,), (score,) = model.predict([text or ""])
        assert row["found"]["lang_pred"] == name and row["found"]["score"] == pytest.approx(score)


def test_shingles_need_little_memory_at_a_time():
    texts = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([f"{i} " + "some words " * 60 for i in range(2000)])], ["id", "text"])
    tracemalloc.start()
    try:
        assert sum(len(out) for out in near_duplicates._sets(5)(iter([texts]))) == 2000
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
