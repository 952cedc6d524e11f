"""Benchmark passages in training documents, by Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a pattern; a shorter item is
one pattern. A table of word pairs says how far the search may move on, so most
words of a clean document are never looked at. Where the pair ends a pattern, the
patterns filed under it are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.storage import bounded_batches, stored
from lendscope.llm.words import plain_words

_SCAN = "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>"


class PatternTable:
    """Search table for patterns of one length in words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))

    def add(self, words: list[bytes], start: int, item: str) -> None:
        end = start + self.length
        for at in range(start + self.block, end + 1):
            block = tuple(words[at - self.block:at])
            self.shifts[block] = min(self.shifts.get(block, self.length), end - at)
        self.buckets[tuple(words[end - self.block:end])][words[start]].append((words, start, item))

    def search(self, words: list[bytes]):
        """``(start, item)`` for every occurrence of every pattern."""
        length, block, shifts = self.length, self.block, self.shifts
        farthest = length - block + 1
        at = length
        while at <= len(words):
            suffix = tuple(words[at - block:at])
            shift = shifts.get(suffix, farthest)
            if not shift:
                start = at - length
                found = words[start:at]
                for source, begin, item in self.buckets[suffix].get(found[0], ()):
                    if source[begin:begin + length] == found:
                        yield start, item
            at += shift or 1


def build_tables(items: list[tuple[str, str | None]], window: int) -> list[PatternTable]:
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, PatternTable(length))
            for start in range(len(words) - length + 1):
                table.add(words, start, item)
    return list(tables.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def scan(text: str | None, tables: list[PatternTable]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged spans of words inside a benchmark passage, and the items found."""
    words = plain_words(text)
    spans, items = set(), set()
    for table in tables:
        for start, item in table.search(words):
            spans.add((start, start + table.length))
            items.add(item)
    return len(words), merge_spans(list(spans)), sorted(items)


def _benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """Id and text of the benchmark items, split into blocks of about ``block_bytes`` of text."""
    source = benchmark.select(
        F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("null")).alias("item"),
        F.col(f"`{text_col}`").alias("text"),
    )
    blocks = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    return [source.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, block_bytes: int = 4 << 20,
) -> DataFrame:
    """Per document: id, ``text_hash``, ``n_words``, ``hits`` (word spans, end exclusive) and ``items``.

    The benchmark is searched in blocks of about ``block_bytes`` of text, each held
    in memory on its own, so it may be larger than memory. NULL and empty texts have
    no words and no hits; a NULL item id is reported as ``null``. An empty benchmark
    finds nothing.
    """
    text = F.col(f"`{text_col}`")
    source = docs.select(F.col(f"`{id_col}`").alias(id_col), F.xxhash64(text).alias("text_hash"), text.cast("string").alias("_text"))
    blocks = _benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)
    parts = [source.withColumn("scan", _scan(F.col("_text"), b, window)).select(id_col, "text_hash", "scan.*") for b in blocks]
    if len(parts) == 1:
        return parts[0]
    merged = reduce(DataFrame.union, [stored(p, "benchmark-hits") for p in parts]).groupBy(id_col, "text_hash").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("rows"),
    )
    # Rows that repeat id and text were merged above and are counted out again.
    return merged.withColumn("hits", _merged(F.col("hits"))).withColumn(
        "rows", F.explode(F.array_repeat(F.lit(1), F.col("rows")))
    ).drop("rows")


def _scan(text: Column, items: DataFrame, window: int) -> Column:
    """Result of :func:`scan` for a text column and one block of benchmark items."""
    shared = items.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])
    tables: list = []

    @pandas_udf(_SCAN)
    def run(texts: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.append(build_tables(shared.value, window))
        rows = [scan(t, tables[0]) for t in texts]
        return pd.DataFrame({
            "n_words": [r[0] for r in rows],
            "hits": [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
            "items": [r[2] for r in rows],
        })

    bounded_batches()
    return run(text)


def _merged(spans: Column) -> Column:
    @pandas_udf("array<struct<start:int,end:int>>")
    def run(rows: pd.Series) -> pd.Series:
        merged = [merge_spans([(x["start"], x["end"]) for x in row]) for row in rows]
        return pd.Series([[{"start": a, "end": b} for a, b in row] for row in merged], dtype=object)

    bounded_batches()
    return run(spans)


def hit_words(hits: Column) -> Column:
    """Number of words inside the merged ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A document is contaminated if at least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, block_bytes: int = 4 << 20,
) -> DataFrame:
    """``docs`` without the contaminated ones; the others stay as they are.

    A benchmark of one block is searched where the documents are read, without a
    shuffle; with more blocks the hits of a document are brought together first.
    """
    text = F.col(f"`{text_col}`")
    blocks = _benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)
    if len(blocks) == 1:
        scanned = docs.withColumn("__scan", _scan(text.cast("string"), blocks[0], window))
        found = F.col("__scan")
        return scanned.where(~is_contaminated(found["n_words"], hit_words(found["hits"]))).drop("__scan")
    found = benchmark_overlap(docs, benchmark, id_col, text_col, item_col, item_text_col, window, block_bytes)
    bad = found.where(is_contaminated(F.col("n_words"), hit_words(F.col("hits")))).select(
        F.col(id_col).alias("__drop_id"), F.col("text_hash").alias("__drop_hash")
    ).distinct()
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("__drop_id")) & (F.xxhash64(text) == F.col("__drop_hash"))
    return docs.join(bad.hint("shuffle_hash"), same, "left_anti")
