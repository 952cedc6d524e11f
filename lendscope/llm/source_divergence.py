"""How the wording of each source differs from the other sources and from its language.

The terms that enough documents of a language use become its vocabulary, held as
minimal acyclic transducers. A second pass streams every text through them and counts
the terms of each source by their ordinals. Blocks of ordinals are then compared on
their own, and their sums and best terms are put together.

The transducers are broadcast. A vocabulary larger than the bound for a broadcast is
taken in turns, with one pass over the texts for each, so memory stays bounded and no
term is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import bounded_batches, stored
from lendscope.llm.term_transducer import TermTransducer
from lendscope.llm.words import LOWER

_LETTERS = frozenset(range(97, 123)) | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every byte that is no letter into a space; non-ASCII counts as letters.
LETTERS_ONLY = bytes(b if b in _LETTERS else 32 for b in LOWER)

_WHOLE = 1_000_000_000
_TERMS_PER_PART = 200_000
_BROADCAST_BYTES = 128 << 20
_HELD_TERMS = 2_000_000
_CELLS = 1_000_000


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS_ONLY).split() if text else []


def _prepared(docs: DataFrame) -> DataFrame:
    empty = F.lit("")
    return docs.select(
        F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"),
        F.coalesce("text", empty).cast("binary").alias("text"),
    )


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each term, added up while the texts of a partition pass by."""
    held: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> Iterator[pd.DataFrame]:
        for lang, counts in held.items():
            yield pd.DataFrame({"lang": lang, "term": list(counts), "docs": list(counts.values())})
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang].update(set(terms(text)))
        if sum(map(len, held.values())) > _HELD_TERMS:
            yield from flushed()
    yield from flushed()


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms that at least ``min_docs`` documents of a language hold: ``lang, term`` (UTF-8)."""
    counted = _prepared(docs).select("lang", "text").mapInPandas(_document_counts, "lang string, term binary, docs bigint")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = ((lang, bytes(term)) for batch in batches for lang, term in zip(batch["lang"], batch["term"]))
    for lang, own in groupby(rows, key=lambda row: row[0]):
        words = [term for _, term in own]
        built = TermTransducer.of(words)
        yield pd.DataFrame({"lang": [lang], "first": [words[0]], "terms": [built.size], "data": [built.to_bytes()]})


class _Vocabulary:
    """Transducers of some stretches of the sorted vocabularies, with the ordinal at which each starts."""

    def __init__(self, parts: list[tuple[str, bytes, int, bytes]]):
        self._parts = parts  # language, first term, first ordinal, transducer
        self._ready: dict[str, list] | None = None

    def __getstate__(self) -> list:
        return self._parts

    def __setstate__(self, parts: list) -> None:
        self.__init__(parts)

    def ordinals(self, lang: str, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``words`` of the terms found, with their ordinals."""
        if self._ready is None:
            self._ready = defaultdict(list)
            for name, _, start, data in self._parts:
                self._ready[name].append((start, TermTransducer.from_bytes(data)))
        for start, transducer in self._ready.get(lang, []):
            found = transducer.ordinals(words)
            there = np.flatnonzero(found >= 0)
            if len(there):
                yield there, found[there] + start


def _vocabularies(kept: DataFrame, total: int) -> Iterator[_Vocabulary]:
    """The whole vocabulary in order, in pieces that are small enough to broadcast."""
    parts = stored(
        kept.repartitionByRange(total // _TERMS_PER_PART + 1, "lang", "term").sortWithinPartitions("lang", "term")
        .mapInPandas(_build, "lang string, first binary, terms bigint, data binary"), "transducers",
    )
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = {(r["lang"], bytes(r["first"])): r["start"] for r in parts.select(
        "lang", "first", F.coalesce(F.sum("terms").over(before), F.lit(0)).alias("start")
    ).toLocalIterator()}
    held, size = [], 0
    for row in parts.toLocalIterator():
        if held and size + len(row["data"]) > _BROADCAST_BYTES:
            yield _Vocabulary(held)
            held, size = [], 0
        first = bytes(row["first"])
        held.append((row["lang"], first, starts[row["lang"], first], bytes(row["data"])))
        size += len(row["data"])
    if held:
        yield _Vocabulary(held)


def _recounted(docs: DataFrame, vocabulary) -> DataFrame:
    """Occurrences of each kept term in each source: ``lang, source, ordinal, n``, in partial counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

        def flushed() -> Iterator[pd.DataFrame]:
            for lang, sources in held.items():
                for source, counts in sources.items():
                    words, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                    for there, ordinals in vocabulary.value.ordinals(lang, words):
                        yield pd.DataFrame({"lang": lang, "source": source, "ordinal": ordinals, "n": n[there]})
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                held[lang][source].update(terms(text))
            if sum(len(counts) for sources in held.values() for counts in sources.values()) > _HELD_TERMS:
                yield from flushed()
        yield from flushed()

    return _prepared(docs).mapInPandas(count, "lang string, source string, ordinal bigint, n bigint")


def _numbered(kept: DataFrame, vocabulary) -> DataFrame:
    """Kept terms with their ordinals: ``lang, ordinal, item``."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                words = [bytes(term) for term in own["term"]]
                for there, ordinals in vocabulary.value.ordinals(lang, words):
                    yield pd.DataFrame({"lang": lang, "ordinal": ordinals, "item": [words[i].decode() for i in there]})

    return kept.mapInPandas(number, "lang string, ordinal bigint, item string")


def shares(counts: np.ndarray, totals: np.ndarray, terms_in_lang: int) -> np.ndarray:
    """Smoothed share of each term in whole parts of a billion, exact for counts of any size."""
    if counts.max(initial=0) >= 2**63 // _WHOLE - 1:
        counts = counts.astype(object)
    return (1 + _WHOLE * (counts + 1) // (totals + terms_in_lang)).astype(np.int64)


def _compare(top_terms: int):
    """Compares all sources of a language over one block of ordinals."""

    def compare(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source")
        sources, totals = groups["source"].to_numpy(), groups["total"].to_numpy(np.int64)
        lang, size = groups["lang"].iloc[0], int(groups["terms"].iloc[0])
        ordinals, columns = np.unique(counts["ordinal"].to_numpy(np.int64), return_inverse=True)
        rows = np.searchsorted(sources, counts["source"].to_numpy()) if len(counts) else columns
        table = np.zeros((len(sources), len(ordinals)), np.int64)
        table[rows, columns] = counts["n"].to_numpy(np.int64)
        own = shares(table, totals[:, None], size)
        whole = shares(table.sum(axis=0), np.int64(groups["lang_total"].iloc[0]), size)
        found = []
        for i, source in enumerate(sources):
            others = np.arange(len(sources)) != i
            gaps = own[i] - own[others]
            found.append(pd.DataFrame({
                "source": source, "part": "pair", "item": sources[others], "ordinal": -1,
                "value": (gaps * gaps // own[others]).sum(axis=1),
            }))
            more = np.flatnonzero((table[i] > 0) & (own[i] > whole))
            gap = own[i][more] - whole[more]
            values = gap * gap // whole[more]
            best = np.lexsort((ordinals[more], -values))[:top_terms]
            found.append(pd.DataFrame({
                "source": source, "part": "term", "item": None, "ordinal": ordinals[more][best], "value": values[best],
            }))
        return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "ordinal", "value"]]

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Distance between the sources of a language, and the terms that mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty text there, and
    other columns are ignored. Returns ``lang, source, part, item, value, rank``: with
    part ``pair`` the distance to every other source of the language, with part ``term``
    the ``top_terms`` terms most overused against the whole language. Equal values rank
    by item in byte order. Repeated rows count as often as they occur. Sources without
    terms still get their pairs, a language with one source has none, and an empty table
    gives no rows.
    """
    bounded_batches()
    spark = docs.sparkSession
    kept = stored(kept_terms(docs, min_docs), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    counted = numbered = None
    for piece in _vocabularies(kept, kept.count()):
        vocabulary = spark.sparkContext.broadcast(piece)
        more, names = _recounted(docs, vocabulary), _numbered(kept, vocabulary)
        counted, numbered = (more, names) if counted is None else (counted.union(more), numbered.union(names))
    if counted is None:
        counted = spark.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
        numbered = spark.createDataFrame([], "lang string, ordinal bigint, item string")
    counts = stored(counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term-counts")

    present = _prepared(docs).select("lang", "source", F.lit(0).cast("bigint").alias("n"))
    groups = present.union(counts.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
    langs = in_lang.join(sizes, "lang", "left").select(
        "lang", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.greatest(F.lit(1), F.floor(F.lit(_CELLS) / F.col("sources"))).alias("width"),
    )
    langs = stored(langs, "languages")
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / F.col("width")))).alias("block")
    dealt_groups = groups.join(langs, "lang").select("lang", "source", "total", "lang_total", "terms", blocks)
    dealt_counts = counts.join(langs.select("lang", "width"), "lang").select(
        "lang", F.floor(F.col("ordinal") / F.col("width")).alias("block"), "source", "ordinal", "n"
    )
    partial = dealt_counts.groupBy("lang", "block").cogroup(dealt_groups.groupBy("lang", "block")).applyInPandas(
        _compare(top_terms), "lang string, source string, part string, item string, ordinal bigint, value bigint"
    )
    partial = stored(partial, "divergences")

    keys = ["lang", "source"]
    pairs = partial.where("part = 'pair'").groupBy(*keys, "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "item"))
    )
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "ordinal"))
    marks = partial.where("part = 'term'").drop("item").withColumn("rank", best).where(F.col("rank") <= top_terms)
    columns = [*keys, "part", "item", "value", "rank"]
    return pairs.select(columns).union(marks.join(numbered, ["lang", "ordinal"]).select(columns))
