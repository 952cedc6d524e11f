"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is 64 bits; documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form groups.

Two fingerprints within ``max_bits`` bits agree on at least one of
``max_bits + 1`` blocks of bits. Fingerprints are therefore dealt into shards by
block value, each shard is searched with a BK-tree, and every link is found in
some shard. A shard above ``tree_size`` is dealt again by further blocks of its
remaining bits until its trees are small, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.components import connected_components
from lendscope.llm.storage import bounded_batches, stored
from lendscope.llm.words import spaced_words

BITS = 64
HASH_SEED = 42

_SHIFTS = np.arange(8, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    lanes = (hashes[:, None] >> _SHIFTS) & _LANES
    # Each byte of a lane counts one bit; 255 rows cannot overflow it.
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)
    return counts.T.reshape(BITS)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included, as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. A text with
    fewer words is one shingle; NULL and texts without words give zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, dtype=np.uint64)
    bits = np.packbits(2 * _bit_counts(hashes) > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a bigint."""

    @pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    bounded_batches()
    return compute(text)


class BKTree:
    """Integers under Hamming distance; a child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored integers at most ``radius`` bits away, following only edges that can hold one."""
        stack = [self.root] if self.root else []
        while stack:
            stored_value, children = stack.pop()
            distance = (stored_value ^ value).bit_count()
            if distance <= radius:
                yield stored_value
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    stack.append(children[edge])


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links ``(value, representative)`` joining all values that a BK-tree connects within ``radius``.

    One link per value that is not its group's representative, however many
    pairs the group holds.
    """
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = BKTree()
    for value in values:
        unsigned = value & (2**BITS - 1)
        if unsigned in parent:
            continue
        parent[unsigned] = unsigned
        for near in tree.within(unsigned, radius):
            parent[find(near)] = find(unsigned)
        tree.add(unsigned)
    return [(_signed(x), _signed(find(x))) for x in parent if find(x) != x]


def _split_masks(fixed: int, blocks: int) -> list[int]:
    """``fixed`` extended by each of ``blocks`` equal parts of the bits it leaves free."""
    free = [b for b in range(BITS) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in free[i::blocks]) for i in range(blocks)]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def _long(mask: int) -> Column:
    return F.lit(_signed(mask)).cast("bigint")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, tree_size: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""

    @pandas_udf("array<struct<a:bigint,b:bigint>>")
    def search(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in tree_links([int(x) for x in s], max_bits)] for s in shards], dtype=object)

    links = []
    masks = {0: _split_masks(0, max_bits + 1)}
    members = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while True:
        finer = F.create_map(*(
            part for mask, parts in masks.items()
            for part in (_long(mask), F.array(*(_long(m) for m in parts)))
        ))
        dealt = members.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = stored(dealt.groupBy("mask", "block").count().where("count > 1"), "shard-sizes")
        shards = dealt.join(sizes.where(F.col("count") <= tree_size).drop("count"), ["mask", "block"])
        links.append(
            shards.groupBy("mask", "block").agg(F.collect_list("fingerprint").alias("shard"))
            .select(F.explode(search("shard")).alias("link")).select("link.a", "link.b")
        )
        large = sizes.where(F.col("count") > tree_size).drop("count")
        if large.isEmpty():
            break
        members = stored(dealt.join(large, ["mask", "block"]).select("fingerprint", "mask"), "large-shards")
        masks = {m: _split_masks(m, max_bits + 1) for level in masks.values() for m in level}
    return reduce(DataFrame.union, links)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """``(id, fingerprint, component_id, text_hash)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the group of documents reachable over
    links of at most ``max_bits`` differing bits. Documents without words share
    fingerprint zero and are linked like any others. Rows with equal texts or ids
    each keep a row of their own; where every id of a group is NULL, so is its
    ``component_id``. An empty table gives an empty result.
    """
    marked = stored(
        docs.select(
            F.col(f"`{id_col}`").alias(id_col),
            simhash(F.col(f"`{text_col}`").cast("string"), shingle_words).alias("fingerprint"),
            F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
        ),
        "simhash",
    )
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints")
    roots = stored(connected_components(fingerprint_links(distinct, max_bits)), "roots")
    linked = roots.join(distinct, roots["node"] == distinct["fingerprint"])
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = roots.join(firsts, "root").select(F.col("node").alias("fingerprint"), "group_id")
    # Stored, so that the join below reads two plain tables and a fingerprint shared by many documents can be split.
    component = stored(
        distinct.join(groups, "fingerprint", "left").select(
            "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
        ),
        "components",
    )
    return marked.join(component, "fingerprint").select(id_col, "fingerprint", "component_id", "text_hash")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest id.

    Of rows that repeat both id and text, one stays. Rows without an id are kept,
    since nothing tells them apart from their group.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    known = F.col(f"`{id_col}`").isNotNull()
    if not groups.where(known).groupBy(id_col, "text_hash").count().where("count > 1").isEmpty():
        docs = docs.where(known).dropDuplicates([id_col, text_col]).unionByName(docs.where(~known))
    drop = groups.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("__drop_id"), F.col("text_hash").alias("__drop_hash")
    ).distinct()
    text_hash = F.xxhash64(F.col(f"`{text_col}`"))
    same = (F.col(f"`{id_col}`") == F.col("__drop_id")) & (text_hash == F.col("__drop_hash"))
    return docs.join(drop.hint("shuffle_hash"), same, "left_anti")
