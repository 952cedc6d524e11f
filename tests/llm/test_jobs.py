"""Corpus jobs on small tables that the tests write, compared column by column with plain Python versions.

All texts, addresses, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from lendscope.llm import jobs, pii, secret_examples, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))


RNG = random.Random(11)
PASSAGE = sentence(RNG, 60)
TEXTS = [
    None, "", "  \n", "One", "one", "two words", "Ünï côdé 漢字", f"{PASSAGE}\nends here", f"starts here\n{PASSAGE}",
    "mail ann@example.com or bob@mail.example.org., host 10.1.2.3 not 10.1.2.300, +1 (555) 010-0199",
    "cards 4111 1111 1111 1111 and 4111 1111 1111 1112; a@b.c@d.e 1.2.3.4.5.6.7.8", *[sentence(RNG, 30) for _ in range(12)],
]
ITEMS = {"a": PASSAGE[:200], "b": "two words", "c": None, "d": "", "e": "never seen anywhere"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_root(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_document(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[0] for r in rows})
    return sorted(rows)


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, root):
    prints = [plain_fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    want = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    assert by_document(jobs.near_duplicate_documents(spark, root)) == want


def test_shards_sizes_and_checksums(spark, root):
    rows = by_document(jobs.document_shards(spark, root))
    assert [r[1:3] for r in rows] == [
        (len((t or "").encode()) + 8, None if t is None else zlib.crc32(t.encode())) for t in TEXTS
    ]
    assert {r[3] for r in rows} == {"rows"} and {r[6] for r in rows} == {None}
    slots = {}
    for r in rows:
        slots.setdefault(r[4], []).append(r[5])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    assert max(map(len, slots.values())) <= 1  # fewer documents than shards


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_contamination(spark, root):
    want = []
    for i, text in enumerate(TEXTS):
        words, hit, items = plain_words(text), set(), set()
        for item, passage in ITEMS.items():
            own = plain_words(passage)
            size = min(13, len(own))
            windows = {tuple(own[j:j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words) - size + 1 if own else 0):
                if tuple(words[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    items.add(item)
        want.append((i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    assert by_document(jobs.benchmark_contamination(spark, root)) == want
    assert sum(w[5] for w in want) == 3


def plain_personal_data(text):
    """The four patterns as they read, without the shortcuts of the library."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [
        ("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if all(int(p) <= 255 for p in m[0].split("."))
    ]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and checked % 10 == 0:
            found.append(("card", *m.span()))
    found += [
        ("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15
    ]
    return sorted(found, key=lambda f: (f[1], pii.KINDS.index(f[0])))


def test_personal_data(spark, root):
    got = by_document(jobs.document_personal_data(spark, root))
    for (_, *counts, digest, spans, n_secret), text in zip(got, TEXTS):
        base = plain_personal_data(text or "")
        assert counts == [sum(k == kind for k, *_ in base) for kind in pii.KINDS]
        listed = [":".join(map(str, s)) for s in base]
        assert digest == sha(",".join(listed)) and set(listed) <= set(spans.split(",")) | {""}
        assert n_secret == spans.count("secret:")


def test_secrets_are_learned_from_examples(spark):
    """Secrets in texts that the tagger never saw, half of them under names that the labelling rule does not know."""
    rng = random.Random(12)
    docs = [(i, sentence(rng, 40)) for i in range(1500)]
    tagger = pii.learn_from_examples(spark.createDataFrame(docs, "doc_id bigint, text string"))
    texts, secrets = [], []
    for i in range(100):
        secrets.append("".join(rng.choices("0123456789abcdef", k=40)))
        texts.append(f'{sentence(rng, 20)} {"token" if i % 2 else "signing"} = "{secrets[-1]}" {sentence(rng, 20)}')
    _, found = pii.find_all(texts, tagger)
    right = sum(("secret", t.index(s), t.index(s) + 40) in f for t, s, f in zip(texts, secrets, found))
    assert right >= 90
    _, refused = pii.find_all([f"{sentence(rng, 9)} 4111111111111112 {sentence(rng, 9)}"], tagger)
    assert refused == [[]]


def test_made_up_secrets_are_labelled():
    for seed in range(200):
        text = secret_examples.with_secret("some words around it", seed)
        [(_, start, end)] = secret_examples.named_secrets(text)
        assert re.fullmatch("[A-Za-z0-9]{20,64}", text[start:end]) and not text[end:end + 1].isalnum()


def test_token_digests(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    want = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert by_document(jobs.encoded_documents(spark, root)) == want


@pytest.mark.parametrize("job", [
    jobs.near_duplicate_documents, jobs.document_shards, jobs.benchmark_contamination, jobs.document_personal_data,
    jobs.encoded_documents, jobs.deduplicated_lines, corpus_pipeline.run,
])
def test_empty_tables_give_empty_results(spark, empty_root, job):
    assert job(spark, empty_root).isEmpty()


def test_stages_of_the_pipeline(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cut = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, root).collect()}
    assert cut[8]["text"] == "starts here" and cut[8]["n_chars"] == 11
    assert all(cut[i]["text"] == t for i, t in enumerate(TEXTS) if i != 8)
    single = {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, root).collect()}
    assert single == {r[2] for r in by_document(jobs.near_duplicate_documents(spark, root))}
    clean = {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, root).collect()}
    assert set(range(len(TEXTS))) - clean == {5, 7, 8}
    assert corpus_pipeline.run(spark, root).count() == len(single - {5, 7}) - (8 in single) + (8 in single)


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "same text here"), (None, "same text here"), (3, "other"), (3, "other")], "doc_id bigint, text string")
    assert sorted(r["text"] for r in simhash.keep_one_per_group(docs).collect()) == ["other", "same text here", "same text here"]


def test_a_passage_that_repeats_itself_keeps_its_first_copy(spark):
    from lendscope.llm import line_dedup

    line = sentence(random.Random(13), 20)
    docs = spark.createDataFrame([(1, "\n".join([line] * 6)), (2, "\n".join([line] * 3))], "doc_id bigint, text string")
    assert [r["text"] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == ["\n".join([line] * 3), ""]
