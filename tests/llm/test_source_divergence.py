"""Source divergence against a brute-force count, and the transducer against a sorted list. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import source_divergence as divergence
from lendscope.llm.source_divergence import shares, source_divergence
from lendscope.llm.term_transducer import TermTransducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, ordinal string"


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abßc", max_size=6)), st.lists(st.text("abßcd", max_size=7), max_size=10))
def test_transducer_numbers_words_in_order(words, others):
    ordered = sorted(word.encode() for word in words)
    transducer = TermTransducer.from_bytes(TermTransducer.of(ordered).to_bytes())
    asked = ordered + [word.encode() for word in others]
    want = [ordered.index(word) if word in ordered else -1 for word in asked]
    assert transducer.ordinals(asked).tolist() == want and transducer.size == len(ordered)


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([10**11, 3], np.int64), np.int64(10**12)
    assert shares(counts, total, 7).tolist() == [1 + 10**9 * (10**11 + 1) // (10**12 + 7), 1 + 4 * 10**9 // (10**12 + 7)]


def brute_force(rows, min_docs, top):
    by_lang = defaultdict(list)
    for text, lang, source in rows:
        by_lang[lang or ""].append((TERM.findall((text or "").translate(LOWER)), source or ""))
    found = set()
    for lang, docs in by_lang.items():
        in_docs = Counter(term for words, _ in docs for term in set(words))
        kept = {term for term, n in in_docs.items() if n >= min_docs}
        counts = {source: Counter() for _, source in docs}
        for words, source in docs:
            counts[source].update(word for word in words if word in kept)

        def share(of):
            return {term: 1 + 10**9 * (of[term] + 1) // (sum(of.values()) + len(kept)) for term in kept}

        whole = share(sum(counts.values(), Counter()))
        own = {source: share(of) for source, of in counts.items()}
        for source in own:
            parts = {
                "pair": [(sum((own[source][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in own if o != source],
                "term": [
                    ((own[source][t] - whole[t]) ** 2 // whole[t], t) for t in kept
                    if counts[source][t] and own[source][t] > whole[t]
                ],
            }
            for part, values in parts.items():
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked) if part == "pair" or i < top}
    return found


@pytest.mark.parametrize("terms_per_part", [200_000, 1])
def test_divergence_equals_brute_force(spark, monkeypatch, terms_per_part):
    monkeypatch.setattr(divergence, "_TERMS_PER_PART", terms_per_part)
    rng = random.Random(4)
    words = ["Über", "the", "THE", "and", "x", "été", "𝔘", "can't", "a1b", "ſ"] + ["w" * i for i in range(1, 9)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice("abc")) for _ in range(60)]
    rows += [(None, "en", None), ("", "en", "silent"), ("rare words only", "fr", "a"), (None, "fr", "b"), ("y" * 50_000, "en", "a")]
    rows += [("one text in many copies", "en", "b")] * 40
    docs = spark.createDataFrame([(i, *row, "t", "o") for i, row in enumerate(rows)], SCHEMA)
    got = source_divergence(docs, min_docs=3, top_terms=5).collect()
    assert {tuple(row) for row in got} == brute_force(rows, 3, 5) and len(got) == len(set(got))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
