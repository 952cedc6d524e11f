"""Language identification by word frequency, with character n-grams for unseen words.

A word seen in training adds its log frequency in each language. An unseen word
falls back to its longest character n-grams that were seen, from five characters
down to one. The language with the highest total wins.

All words and n-grams of the training sample count. They are stored only for the
languages that have them, so the model grows with the sample and not with the
number of languages times the number of words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.storage import bounded_batches, in_sample

UNDETERMINED = "und"
_LONGEST = 5
_REMEMBERED = 100_000
_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    padded = f"_{word}_"
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class _Frequencies:
    """Smoothed log frequencies of words, or of n-grams of one size, by language.

    An entry that a language lacks counts as half an occurrence in the language with
    the most text. This floor is the same for all, so a small sample neither helps
    nor harms a language where nothing was seen.
    """

    def __init__(self, counts: pd.DataFrame, languages: int) -> None:
        """``counts``: rows of ``entry``, ``lang`` (number of the language) and ``n``, one per entry and language."""
        place, entries = pd.factorize(counts["entry"])
        order = np.argsort(place, kind="stable")
        n = counts["n"].to_numpy(dtype=float)[order]
        self.places = {entry: i for i, entry in enumerate(entries)}
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(entries)))]).astype(np.int64)
        self._langs = counts["lang"].to_numpy(dtype=np.int32)[order]
        self._languages = languages
        totals = np.bincount(self._langs, n, minlength=languages)
        self._gains = np.log1p(2 * n * totals.max(initial=0) / totals[self._langs]).astype(np.float32)

    def total(self, places: list[int]) -> np.ndarray:
        """Sum over the entries at ``places`` by language, above the floor."""
        at = np.array(places, dtype=np.int64)
        starts, sizes = self._starts[at], self._starts[at + 1] - self._starts[at]
        rows = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self._langs[rows], self._gains[rows], minlength=self._languages)


class LanguageModel:
    """Per-language log frequencies of words and character n-grams."""

    def __init__(self, counts: dict[str, dict[str, int]]) -> None:
        """``counts``: word to counts per language."""
        rows = [
            (size, entry, lang, n) for word, by_lang in counts.items() for lang, n in by_lang.items()
            for size in range(_LONGEST + 1) for entry in (_grams(word, size) if size else [word])
        ]
        table = pd.DataFrame(rows, columns=["size", "entry", "lang", "n"])
        self._learn(table.groupby(["size", "entry", "lang"], as_index=False)["n"].sum())

    @classmethod
    def from_table(cls, table: pd.DataFrame) -> LanguageModel:
        """Model of counted entries: ``size`` (0 for words, else characters of the n-gram), ``entry``, ``lang``, ``n``."""
        model = cls.__new__(cls)
        model._learn(table)
        return model

    def _learn(self, table: pd.DataFrame) -> None:
        self.languages = sorted(table["lang"].unique())
        table = table.assign(lang=pd.Categorical(table["lang"], self.languages).codes)
        self.words, *self.grams = (
            _Frequencies(table[table["size"] == size], len(self.languages)) for size in range(_LONGEST + 1)
        )

    def _unseen(self, word: str) -> np.ndarray:
        for size in range(min(_LONGEST, len(word) + 2), 0, -1):
            grams = self.grams[size - 1]
            known = [grams.places[g] for g in _grams(word, size) if g in grams.places]
            if known:
                return grams.total(known) / len(known)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None, remembered: dict[str, np.ndarray]) -> tuple[str, float]:
        """Language and its share of the probability; ``und`` and 0 for texts without letters.

        ``remembered`` keeps the scores of unseen words between calls.
        """
        words = _WORD.findall(text.lower()) if text else []
        # Signs such as ½ pass for word characters but are no letters.
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNDETERMINED, 0.0
        seen, total = [], np.zeros(len(self.languages))
        for word in words:
            place = self.words.places.get(word)
            if place is not None:
                seen.append(place)
                continue
            score = remembered.get(word)
            if score is None:
                if len(remembered) >= _REMEMBERED:
                    remembered.clear()
                score = remembered[word] = self._unseen(word)
            total += score
        total += self.words.total(seen)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum())


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
    rows_per_language: int = 1500,
) -> LanguageModel:
    """Learn from a bounded sample of labelled rows.

    About ``rows_per_language`` documents of each language are drawn by a hash of
    their key. Every word of the sample and all its n-grams are counted, so a
    language with few documents stays in the model. Rows without a language or text
    teach nothing.
    """
    key, lang = F.col(f"`{key_col}`"), F.col(f"`{lang_col}`")
    labelled = docs.where(lang.isNotNull() & F.col(f"`{text_col}`").isNotNull())
    sizes = labelled.groupBy(lang.alias("lang")).count().collect()
    if not sizes:
        return LanguageModel({})
    chosen = F.lit(False)
    for row in sizes:
        chosen = chosen | ((lang == row["lang"]) & in_sample(key, row["count"], rows_per_language))
    word = F.explode(F.split(F.lower(F.col(f"`{text_col}`")), r"[^\p{L}]+"))
    counted = (
        labelled.where(chosen).select(lang.alias("lang"), word.alias("word")).where("word <> ''")
        .groupBy("word", "lang").count()
        .select("lang", "count", F.explode(_entries(F.col("word"))).alias("e"))
        .groupBy("e.size", "e.entry", "lang").agg(F.sum("count").alias("n"))
    )
    return LanguageModel.from_table(counted.toArrow().to_pandas())


def _entries(word: Column) -> Column:
    """The word (size 0) and its n-grams as an array of ``size`` and ``entry``."""
    padded = F.concat(F.lit("_"), word, F.lit("_"))
    found = [F.array(word), *(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))."), F.lit(1)) for size in range(1, _LONGEST + 1)
    )]
    return F.concat(*(
        F.transform(entries, lambda e: F.struct(F.lit(size).alias("size"), e.alias("entry")))
        for size, entries in enumerate(found)
    ))


def language_of(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) predicted from ``text`` alone.

    NULL texts and texts without a letter are ``und`` with score 0; of equally likely
    languages the first in alphabetical order wins.
    """
    shared, remembered = docs.sparkSession.sparkContext.broadcast(model), {}

    @pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.predict(t, remembered) for t in texts]
        return pd.DataFrame({"lang": [r[0] for r in rows], "score": [r[1] for r in rows]})

    bounded_batches()
    return run(text)
