"""Main text of web pages by wrapper induction.

Pages of one host are compared in groups. Simple tree matching aligns the boxes of each
page with those of a reference page. Boxes that say the same on pages with different
main texts belong to the template of the host; boxes whose text varies are slots, and
the slots that are no menu, advert or comment hold the main text.

Pages are ordered by host, so a host with any share of all pages spreads over many
tasks, and a task holds one group at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.page_layout import Box, parse
from lendscope.llm.storage import bounded_batches

_GROUP_PAGES = 64
_GROUP_CHARS = 16 << 20


class _Shape:
    """Layout of a box: its kind, the recurring text it holds if any, and the shapes within.

    Equal layouts in a group are one object.
    """

    __slots__ = ("kind", "anchor", "inner", "size")

    def __init__(self, kind: str, anchor: str | None, inner: tuple[_Shape, ...]):
        self.kind, self.anchor, self.inner, self.size = kind, anchor, inner, 1 + sum(shape.size for shape in inner)

    def likeness(self, other: _Shape) -> int:
        """How well two boxes of one kind fit: best if they say the same, worst if only one says what others say too."""
        if self.anchor is None and other.anchor is None:
            return 3
        if self.anchor is None or other.anchor is None:
            return 1
        return 4 if self.anchor == other.anchor else 2


def _chosen(weights: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows and columns, both ascending, with the greatest sum of weights."""
    best = np.zeros((weights.shape[0] + 1, weights.shape[1] + 1), np.int64)
    for i, row in enumerate(weights):
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + row))
    pairs, (i, j) = [], weights.shape
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def tree_matcher():
    """Simple tree matching: the best set of boxes that two layouts share in the same order and nesting.

    The function returned gives its weight and pairs of places in page order, and remembers its answers.
    """

    @cache
    def matched(a: _Shape, b: _Shape) -> tuple[int, list[tuple[int, int]]]:
        if a.kind != b.kind:
            return 0, []
        pairs, weight = [(0, 0)], a.likeness(b)
        if a.inner and b.inner:
            kinds_a, kinds_b = list(dict.fromkeys(a.inner)), list(dict.fromkeys(b.inner))
            weights = np.array([[matched(x, y)[0] for y in kinds_b] for x in kinds_a])
            index_a, index_b = {x: i for i, x in enumerate(kinds_a)}, {y: j for j, y in enumerate(kinds_b)}
            weights = weights[np.ix_([index_a[x] for x in a.inner], [index_b[y] for y in b.inner])]
            starts_a = np.cumsum([1, *(x.size for x in a.inner)]).tolist()
            starts_b = np.cumsum([1, *(y.size for y in b.inner)]).tolist()
            for i, j in _chosen(weights):
                weight += int(weights[i, j])
                pairs += [(starts_a[i] + x, starts_b[j] + y) for x, y in matched(a.inner[i], b.inner[j])[1]]
        return weight, pairs

    return matched


class _Page:
    """A parsed page with its boxes in page order, and what each box says itself."""

    def __init__(self, html: str | None):
        self.root = parse(html)
        self.boxes: list[Box] = []
        self._list(self.root)
        self.texts = ["\n".join(box.blocks()) for box in self.boxes]
        self.main = max(self.texts, key=len)

    def _list(self, box: Box) -> None:
        self.boxes.append(box)
        for inner in box.inner():
            self._list(inner)

    def shape(self, recurring: set[tuple[str, str]], known: dict[tuple, _Shape]) -> _Shape:
        places = iter(range(len(self.boxes)))

        def of(box: Box) -> _Shape:
            said = (box.kind, self.texts[next(places)])
            key = (box.kind, said[1] if said in recurring else None, tuple(of(inner) for inner in box.inner()))
            return known.setdefault(key, _Shape(*key))

        return of(self.root)


def _template(pages: list[_Page]) -> list[set[int]]:
    """For each page the places of the boxes that belong to the template of the group.

    A slot is template if its texts recur: a quarter or more of them repeat those of pages
    with another main text. Boxes that the reference page lacks are judged by their kind.
    """
    said: dict = defaultdict(set)
    for page in pages:
        for box, text in zip(page.boxes, page.texts):
            if text:
                said[box.kind, text].add(page.main)
    recurring, known = {key for key, mains in said.items() if len(mains) > 1}, {}
    shapes = [page.shape(recurring, known) for page in pages]
    reference = sorted(shapes, key=lambda shape: shape.size)[len(pages) // 2]
    matched = tree_matcher()
    slots = []
    filled: dict[int | str, dict[str, set[str]]] = defaultdict(lambda: defaultdict(set))
    for page, shape in zip(pages, shapes):
        own: list[int | str] = [box.kind for box in page.boxes]
        for of_reference, place in matched(reference, shape)[1]:
            own[place] = of_reference
        slots.append(own)
        for slot, text in zip(own, page.texts):
            if text:
                filled[slot][text].add(page.main)
    recurs = set()
    for slot, texts in filled.items():
        total = sum(map(len, texts.values()))
        if total - len(texts) >= max(1, total / 4):
            recurs.add(slot)
    return [{place for place, slot in enumerate(own) if slot in recurs} for own in slots]


def _main_text(page: _Page, template: set[int]) -> str:
    """Text blocks of the slots that hold the article, in page order."""
    places = {id(box): place for place, box in enumerate(page.boxes)}

    def read(box: Box, in_article: bool, kept: list[tuple[bool, str]]) -> None:
        marked = in_article or box.tag in ("article", "main")
        if box.aside or box.tag == "footer" or box.tag == "header" and not marked:
            return
        blocks = box.blocks()
        menu = not marked and 2 * box.linked > sum(map(len, blocks))
        own = bool(blocks) and places[id(box)] not in template and not menu
        for item in box.items:
            if isinstance(item, Box):
                read(item, marked, kept)
            elif own:
                kept.append((marked, item))

    kept: list[tuple[bool, str]] = []
    read(page.root, False, kept)
    marked = any(in_article for in_article, _ in kept)
    return "\n".join(text for in_article, text in kept if in_article or not marked)


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each of some pages of one host."""
    parsed = [_Page(html) for html in pages]
    return [_main_text(page, template) for page, template in zip(parsed, _template(parsed))]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []
    size = 0

    def done() -> pd.DataFrame:
        texts = main_texts([row[3] for row in held])
        return pd.DataFrame({"id": [row[1] for row in held], "url": [row[2] for row in held], "text": texts})

    for batch in batches:
        for row in zip(batch["host"], batch["id"], batch["url"], batch["html"]):
            length = len(row[3] or "")
            if held and (row[0] != held[0][0] or len(held) == _GROUP_PAGES or size + length > _GROUP_CHARS):
                yield done()
                held, size = [], 0
            held.append(row)
            size += length
    if held:
        yield done()


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page without menus, adverts, notices, forms and comments: id, url, ``text``.

    Text blocks are joined by line breaks, with character references decoded and white
    space within a block reduced to single spaces. A page that marks its article is read
    there alone. NULL and empty pages, and pages without text, give an empty text; pages
    without a URL are compared with each other. Repeated rows each give their text, other
    columns are ignored, and an empty table gives no rows.
    """
    bounded_batches()
    url = F.col(f"`{url_col}`")
    kind = pages.schema[id_col].dataType.simpleString()
    ordered = pages.select(
        F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.col(f"`{id_col}`").cast("string").alias("id"), url.alias("url"), F.col(f"`{html_col}`").alias("html"),
        F.xxhash64(url, f"`{id_col}`").alias("place"),
    )
    found = ordered.repartitionByRange("host", "place").sortWithinPartitions("host", "place").select(
        "host", "id", "url", "html"
    ).mapInPandas(_extract, "id string, url string, text string")
    return found.select(F.col("id").cast(kind).alias(id_col), F.col("url").alias(url_col), "text")
