"""Corpus operators on small tables with odd rows, against brute force, exact round trips and known answers.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lendscope.llm import (
    bpe, decontamination, jobs, language_id, license_scan, line_dedup, pii, sharding, simhash, storage, toxicity,
    vector_search,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, _id string, row_number int"


def table(spark, texts):
    """Documents with columns whose names clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, None, "s", "x", 7) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = sentence(rng, 300)
    texts = [None, "", "one", "one", base, base] + [base.replace(w, "new", 1) for w in base.split()[:40]]
    texts += [sentence(rng, 20) for _ in range(30)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in group[:]:
            for j, other in enumerate(prints):
                if ((prints[i] ^ other) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert [got[i]["fingerprint"] for i in range(len(texts))] == prints
    roots = [got[i]["component_id"] for i in range(len(texts))]
    assert all((roots[i] == roots[j]) == (group[i] == group[j]) for i in range(len(texts)) for j in range(len(texts)))
    kept = simhash.keep_one_per_group(table(spark, texts))
    assert kept.count() == len(set(roots)) and kept.columns == table(spark, texts).columns
    assert {r["_id"] for r in kept.collect()} == {"x"}


def test_crowded_shards_are_dealt_again(spark):
    rng = random.Random(2)
    values = {0}
    while len(values) < 400:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = {frozenset((r["a"], r["b"])) for r in simhash.fingerprint_links(prints, 2, tree_size=16).collect()}
    assert all((a ^ b).bit_count() for a, b in links)
    reached, waiting = {0}, [0]
    while waiting:
        at = waiting.pop()
        for link in links:
            if at in link and not link <= reached:
                waiting += link - reached
                reached |= link
    assert reached == values


def test_notices_are_found_each_time(spark):
    text = "Intro. Released under the MIT License. More words. released under the new MIT license, again"
    found = table(spark, [text, None, "", "the mit"]).select(license_scan.license_notices(F.col("text")).alias("n")).collect()
    assert [text[n["start"]:n["end"]] for n in found[0]["n"]] == [
        "Released under the MIT License", "released under the new MIT license"
    ]
    assert [len(r["n"]) for r in found[1:]] == [0, 0, 0]


@pytest.mark.parametrize("notice, text", [
    ("gpl-2.0-short", "This work is licensed under the GNU General Public License, version 2"),
    (None, "This work is licensed under the GNU General Public License, version 1"),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nd-3.0-name-1", "Licensed under CC BY-ND 3.0."),
    (None, "Licensed under CC BY-ND 9.0."),
    (None, "Released under the Example License."),
    *((name, license_scan.NOTICES[name]) for name in (
        "gpl-2.0-header", "lgpl-2.1-header", "agpl-3.0-header", "mpl-2.0-header", "mit-text", "isc-text", "unlicense-text",
        "bsd-2-clause-text", "bsd-3-clause-text", "apache-2.0-text", "cc0-1.0-text", "gpl-2.0-text", "gpl-3.0-text",
        "lgpl-2.1-text", "lgpl-3.0-text", "mpl-2.0-text",
    )),
])
def test_licenses_are_told_apart(notice, text):
    finder = license_scan.NoticeFinder(license_scan.NOTICES, names=license_scan.NAMES)
    found = finder.find(f"Some words before. Copyright 2020 Ann Example. {text} And some words after it.")
    assert [name for name, *_ in found] == ([notice] if notice else [])


@pytest.mark.parametrize("license,text", [
    ("mit", "SPDX-License-Identifier: MIT"), ("apache-2.0", "Licensed under the Apache License 2.0."),
    ("cc-by-3.0", "Licensed under CC BY 3.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc-sa-4.0", "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license"),
    ("gpl-3.0", "Distributed under the GPLv3"), ("gpl-3.0", "Licensed under the GNU GPL version 3"),
    ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("mit", "Released under the well known and widely used, permissive and short MIT License"),
    (None, "Licensed under the GNU GPL version 1"), (None, "the license of the MIT"), (None, "Apache License 1.0"),
])
def test_usual_names_of_licenses_are_found(spark, license, text):
    found = table(spark, [text]).select(license_scan.license_notices(F.col("text")).alias("n")).first()["n"]
    assert [notice["license"] for notice in found] == ([license] if license else [])


def test_toxic_words_are_learned(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 40) + (" nastyword" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int")
    chain = toxicity.train(docs, labels, ["quality", "toxic"])
    p = [r["toxic"] for r in docs.orderBy("doc_id").select(toxicity.probabilities(docs, F.col("text"), chain).alias("p")).select("p.*").collect()]
    assert [x >= 0.5 for x in p[200:400]] == [i % 4 == 0 for i in range(200, 400)]
    assert p[400] < 0.5 and p[401] < 0.5
    assert toxicity.train(docs, labels.limit(0), ["toxic"]).probabilities("any") == [0.5]


@pytest.mark.parametrize("labelled", [[], [(99, 1, 1)], [(0, None, None), (1, 1, None)]])
def test_without_toxicity_labels_all_documents_stay(spark, tmp_path, labelled):
    docs = table(spark, ["a clean text", "another one", None, ""])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labelled, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 4
    assert jobs.toxic_documents(spark, str(tmp_path)).where("toxic").isEmpty()


def test_small_shares_are_sampled(spark):
    rows = 20_000_000
    drawn = spark.range(rows).where(storage.in_sample(F.col("id"), 100 * rows, 2000)).count()
    assert 2 <= drawn <= 60


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 7, 100, 1000])
def test_shuffle_is_a_permutation(spark, rows):
    places = spark.range(rows).select(sharding.shuffled_place(F.col("id"), rows, seed=5).alias("p")).collect()
    assert sorted(r["p"] for r in places) == list(range(rows))


def test_shards_are_even_and_reproducible(spark):
    docs = table(spark, ["a"] * 50 + [None] * 3).unionByName(table(spark, ["a"]))
    first = sharding.shuffle_into_shards(docs, 5)
    sizes = first.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert {r["n"] for r in sizes} <= {10, 11} and all(r["last"] + 1 == r["n"] for r in sizes)
    again = sharding.shuffle_into_shards(docs.repartition(3, "text"), 5)
    assert first.exceptAll(again).isEmpty() and set(docs.columns) <= set(first.columns)


def test_benchmark_passages(spark):
    rng = random.Random(4)
    items = [sentence(rng, 30), "Short item here", None, ""]
    passage = " ".join(items[0].split()[5:19])
    docs = table(spark, [passage.upper() + "! " + sentence(rng, 20), "a short, ITEM here.", None, "", sentence(rng, 50)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for block_bytes in (4 << 20, 60):  # one block, and several
        found = decontamination.benchmark_overlap(docs, benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [(r["n_words"], [tuple(h) for h in r["hits"]], r["items"]) for r in found] == [
            (34, [(0, 14)], ["0"]), (4, [(1, 4)], ["1"]), (0, [], []), (0, [], []), (50, [], []),
        ]
        kept = decontamination.drop_contaminated(docs, benchmark, block_bytes=block_bytes)
        assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_patterns_and_tagger(spark):
    text = "Write to ann.b@mail.example.com or +1 (555) 010-0199, host 10.0.0.7 not 10.0.0.777, card 4111 1111 1111 1111."
    kinds = [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert kinds == [("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    rng = random.Random(5)
    texts = [f"{sentence(rng, 8)} 10.{rng.randrange(256)}.0.{rng.randrange(256)} {sentence(rng, 8)}" for _ in range(300)]
    tagger = pii.learn_from_patterns(table(spark, texts[:200] + [None, ""]))
    found = pii.tagged_spans(texts[200:], tagger)
    hits = sum(set(pii.pattern_spans(t)) <= set(f) for t, f in zip(texts[200:], found))
    assert hits >= 80


def test_written_out_addresses_are_learned(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(300):
        before, address = sentence(rng, rng.randrange(8, 30)), f"{sentence(rng, 1)} at {sentence(rng, 1)} dot com"
        rows.append((f"{before} {address} {sentence(rng, 8)}", [("email", len(before) + 1, len(before) + 1 + len(address))]))
    tagger = pii.train(spark.createDataFrame(rows[:200], f"text string, spans {pii.SPANS}"))
    _, found = pii.find_all([text for text, _ in rows[200:]] + [""], tagger)
    assert sum(spans == f for (_, spans), f in zip(rows[200:], found)) >= 80 and found[-1] == []


def test_languages_on_held_out_documents(spark, sf001):
    rows = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert language_id.LanguageModel({}).predict("word", {}) == ("und", 0.0)
    assert language_id.LanguageModel({"the": {"en": 2}}).predict("12 !", {}) == ("und", 0.0)


def test_languages_with_few_words_stay(spark):
    rng = random.Random(9)
    rare = "klop mnor pqul rostu vukon wolmy"
    rows = [(i, sentence(rng, 50), "aa") for i in range(50)] + [(50, rare, "zz")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["aa", "zz"]
    assert [model.predict(t, {})[0] for t in (sentence(rng, 20), "klop vukon", "mnorpqul wolm")] == ["aa", "zz", "zz"]
    counts = {}
    for _, text, lang in rows:
        for word in text.split():
            by_lang = counts.setdefault(word, {})
            by_lang[lang] = by_lang.get(lang, 0) + 1
    local = language_id.LanguageModel(counts)
    assert [local.predict(t, {}) for t in (rare, "abcd klopx é")] == [model.predict(t, {}) for t in (rare, "abcd klopx é")]


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(0, 0.2, (300, 10))] + [[0.1] * 10] * 40 + [None, [None] * 10, [float("nan")] * 10]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=7, block_rows=90, query_rows=8)
    whole = np.floor(64 * np.array(vectors[:340], dtype=np.float32).astype(float))
    want = []
    for q in range(0, 340, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(340) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_vector_search_with_copies_and_repeated_ids():
    """Queries of several batches; a third of the vectors are copies and most ids come twice."""
    rng, k = np.random.default_rng(11), 6
    for width, largest in ((0, 9), (3, 9), (70, 9), (70, 10**9)):
        vectors = rng.integers(-largest, largest, (200, width)).astype(float)
        vectors[:60] = vectors[60]
        ids = rng.permutation(200) // 2
        want = []
        whole = [[int(x) for x in v] for v in vectors]
        for q, query in zip(ids, whole):
            scores = sorted((-sum(a * b for a, b in zip(v, query)), i) for i, v in zip(ids, whole) if i != q)
            want += [(q, i, -s) for s, i in scores[:k]]
        assert [(q, i, int(s)) for q, i, s in zip(*vector_search.top_k(ids, vectors, ids, vectors, k))] == want


def test_bounds_take_fewer_products_than_full_comparisons():
    assert [vector_search._levels(width) for width in (0, 10, 64, 65, 768)] == [[4], [4], [4, 16], [4, 16, 32], [4, 16, 32]]


def test_long_texts_encode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library, rng = Tokenizer.from_str(definition), random.Random(7)
    for piece in (8, 50, 300):
        encoder = bpe.TextEncoder(definition, piece)
        for letters in ("abcdefghijklmnopqrstuvwxyz", "the in on er ", "é漢字 \n\t", "'s't're ve!?. ", "0123 .,a"):
            text = "".join(rng.choices(letters, k=1500)) + "<|endoftext|>" + letters
            ids = encoder.encode(text)
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
            assert encoder.decode(ids) == text


def test_later_passages_are_deleted(spark):
    rng = random.Random(8)
    long_line, a, b = sentence(rng, 60), sentence(rng, 30), sentence(rng, 30)
    own = [sentence(rng, 12) for _ in range(6)]
    texts = [
        f"{own[0]}\n{long_line}\n{a}\n{b}", f"{own[1]}\n{long_line}\n{own[2]}", f"{own[3]}\n{a}\n\n{b}\n{own[4]}",
        f"{a}\n{own[5]}", None, "", long_line,
    ]
    docs = table(spark, texts)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.drop("text").exceptAll(docs.drop("text")).isEmpty()
    got = [r["text"] for r in cleaned.orderBy("doc_id").collect()]
    assert got == [texts[0], f"{own[1]}\n{own[2]}", f"{own[3]}\n{own[4]}", texts[3], None, "", ""]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, lang, "s", "x", 7) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)], SCHEMA)
    model = language_id.train(docs)
    assert [model.predict(t, {})[0] for t in ("½ ²", "12 ٣", "½ the dog", None)] == ["und", "und", "en", "und"]


def test_rows_with_one_key_spread_over_buckets(spark):
    """Half of the rows have no key; they are still numbered without gaps, and in many buckets."""
    docs = table(spark, [f"text {i}" for i in range(400)]).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    numbered, total = sharding.number_rows(docs, "doc_id", "n")
    rows = sorted(numbered.where("doc_id is null").select("n").collect())
    assert total == 400 and numbered.select("n").distinct().count() == 400
    assert rows[-1]["n"] - rows[0]["n"] > 300  # one bucket would give 200 numbers in a row
