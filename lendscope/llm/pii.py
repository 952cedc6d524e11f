"""Personal data in texts: exact patterns, and a character tagger that adds what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A
bidirectional LSTM with CRF transitions learns from labelled spans how such data
looks in its surroundings and adds spans that no pattern matches: above all secrets,
such as access tokens and passwords, which have no pattern of their own.

Where the tagger reads a card number whose check digit is wrong or an IP address with
a part above 255, the exact rule wins and the span is dropped. So is a secret of digits
alone, since it cannot be told from any other number.

The tagger reads overlapping windows. Each character takes its tag from the window
in which it lies deepest, and spans are read from the tags of the whole text. If
every labelled span holds a digit or an @, windows with neither are not decoded. One
labelled span without them ("ann at example dot com") has all windows decoded.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.char_tagger import CharTagger, codes
from lendscope.llm.secret_examples import named_secrets, with_secret
from lendscope.llm.storage import bounded_batches, in_sample, stored

#: Kinds that the patterns find.
KINDS = ["email", "ip", "card", "phone"]
#: Kinds that the tagger tells apart.
TAGGED = [*KINDS, "secret"]
WINDOW = 80
_STEP = WINDOW // 2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only; no later start could match.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")

SPANS = "array<struct<kind:string,start:int,end:int>>"


class DataTagger(CharTagger):
    """Tagger of all kinds; with ``everywhere`` it also reads text without a digit or an @."""

    def __init__(self, everywhere: bool) -> None:
        super().__init__(1 + 2 * len(TAGGED))
        self.everywhere = everywhere


def _emails(text: str):
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _number(part: str) -> int:
    part = part.lstrip("0")
    return int(part or 0) if len(part) < 4 else 1000


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything the patterns find, by start and then kind."""
    if not text or not _TELLING.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_number(p) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def windows(text: str, everywhere: bool) -> list[int]:
    """Starts of the windows over ``text``: all with ``everywhere``, else those that hold a digit or an @."""
    if everywhere and len(text) > WINDOW:
        return list(range(0, len(text), _STEP))
    starts = {0} if len(text) <= WINDOW else set()
    for m in _TELLING.finditer(text) if len(text) > WINDOW else ():
        last = m.start() // _STEP * _STEP
        starts |= {last, last - _STEP} if last else {last}
    return sorted(starts)


def _tags(spans: list[tuple[str, int, int]], start: int) -> list[int]:
    """Tags of the window from ``start``: per kind one for the first character and one for the rest."""
    tags = [0] * WINDOW
    for kind, first, end in spans:
        for at in range(max(first, start), min(end, start + WINDOW)):
            tags[at - start] = 1 + 2 * TAGGED.index(kind) + (at > first)
    return tags


def train(labelled: DataFrame, text_col: str = "text", spans_col: str = "spans", most_windows: int = 4000, steps: int = 300) -> DataTagger:
    """Train the tagger on labelled spans (``kind, start, end``).

    At most ``most_windows`` windows are used, chosen by a hash of their text. With
    none, the tagger finds nothing.
    """
    text, spans = F.col(f"`{text_col}`"), F.col(f"`{spans_col}`")
    written_out = F.exists(spans, lambda s: ~text.substr(s["start"] + 1, s["end"] - s["start"]).rlike(_TELLING.pattern))
    everywhere = not labelled.where(written_out).isEmpty()

    @pandas_udf("array<struct<text:string,tags:array<int>>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            [{"text": t[w:w + WINDOW], "tags": _tags([(x["kind"], x["start"], x["end"]) for x in s], w)} for w in windows(t, everywhere)]
            if t else [] for t, s in zip(texts, spans)
        ], dtype=object)

    cuts = labelled.select(F.explode(cut(text, spans)).alias("w")).select("w.*")
    rows = cuts.orderBy(F.xxhash64("text"), "text").limit(most_windows).collect()
    tagger = DataTagger(everywhere)
    if any(any(r["tags"]) for r in rows):
        tagger.fit(np.stack([codes(r["text"], WINDOW) for r in rows]), np.array([r["tags"] for r in rows]), steps)
    else:
        tagger.weights["bias"][0] = 1e6
    return tagger


def learn_from_patterns(docs: DataFrame, text_col: str = "text", key_col: str = "doc_id", rows: int = 4000) -> DataTagger:
    """A tagger taught by the pattern matches alone, in about ``rows`` documents drawn by a hash of their key."""
    sample = docs.where(in_sample(F.col(f"`{key_col}`"), docs.count(), rows)).select(F.col(f"`{text_col}`").alias("text"))
    return train(sample.withColumn("spans", pattern_matches(F.col("text"))))


def pattern_matches(text: Column) -> Column:
    """What the patterns find in a text column, as labelled spans."""

    @pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([_as_rows(pattern_spans(t)) for t in texts], dtype=object)

    bounded_batches()
    return run(text)


def learn_from_examples(docs: DataFrame, text_col: str = "text", key_col: str = "doc_id", rows: int = 4000) -> DataTagger:
    """A tagger taught by about ``rows`` documents, drawn by a hash of their key.

    Its labels are the pattern matches, secrets that stand beside a telling name, and
    made-up secrets set into every fourth of these documents.
    """
    text = F.col(f"`{text_col}`").cast("string")
    sample = docs.where(in_sample(F.col(f"`{key_col}`"), docs.count(), rows)).where(text.isNotNull())
    examples = stored(sample.select(_example(text, F.xxhash64(text)).alias("e")).select("e.*"), "labelled-spans")
    return train(examples)


def labelled_example(text: str, seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """``text``, with a made-up secret for every fourth seed, and the spans in it that are known."""
    text = with_secret(text, seed) if seed % 4 == 0 else text
    secrets = named_secrets(text)
    return text, secrets + [s for s in pattern_spans(text) if _is_free(s, secrets)]


def _example(text: Column, seed: Column) -> Column:
    @pandas_udf(f"text string, spans {SPANS}")
    def run(texts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        made = [labelled_example(t, int(s)) for t, s in zip(texts, seeds)]
        return pd.DataFrame({"text": [t for t, _ in made], "spans": [_as_rows(s) for _, s in made]})

    bounded_batches()
    return run(text, seed)


def _is_free(span: tuple[str, int, int], taken: list[tuple[str, int, int]]) -> bool:
    return all(span[2] <= t[1] or span[1] >= t[2] for t in taken)


def _is_refused(kind: str, found: str) -> bool:
    """Whether an exact rule speaks against what the tagger takes ``found`` for."""
    if kind == "card":
        digits = re.sub("[^0-9]", "", found)
        return not (12 <= len(digits) <= 19 and _luhn(digits))
    if kind == "secret":
        return not re.search("[^0-9 -]", found)
    return kind == "ip" and any(_number(part) > 255 for part in re.findall("[0-9]+", found))


def _as_rows(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def _read_tags(tags: np.ndarray) -> list[tuple[str, int, int]]:
    spans, at = [], 0
    for at in np.flatnonzero(tags):
        kind, inside = TAGGED[(tags[at] - 1) // 2], (tags[at] - 1) % 2
        if inside and spans and spans[-1][2] == at and spans[-1][0] == kind:
            spans[-1] = (kind, spans[-1][1], int(at) + 1)
        else:
            spans.append((kind, int(at), int(at) + 1))
    return spans


def tagged_spans(texts: list[str], tagger: DataTagger, batch: int = 1024) -> list[list[tuple[str, int, int]]]:
    """Spans the tagger reads in each text, after its windows are reconciled."""
    places = [
        (i, start) for i, t in enumerate(texts) if t and (tagger.everywhere or _TELLING.search(t))
        for start in windows(t, tagger.everywhere)
    ]
    depth = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
    spans: list[list] = [[] for _ in texts]
    tags = deep = None
    current = -1
    for low in range(0, len(places), batch):
        part = places[low:low + batch]
        decoded = tagger.decode(np.stack([codes(texts[i][s:s + WINDOW], WINDOW) for i, s in part]))
        for (i, start), own in zip(part, decoded):
            if i != current:
                if current >= 0:
                    spans[current] = _read_tags(tags)
                current, tags, deep = i, np.zeros(len(texts[i]), np.int8), np.zeros(len(texts[i]), np.int8)
            stretch = slice(start, min(start + WINDOW, len(tags)))
            size = stretch.stop - start
            # The edges of the text are no edges of a window.
            own_depth = depth[:size].copy()
            if start == 0:
                own_depth[:_STEP] = WINDOW
            deeper = own_depth > deep[stretch]
            tags[stretch][deeper] = own[:size][deeper]
            deep[stretch][deeper] = own_depth[deeper]
    if current >= 0:
        spans[current] = _read_tags(tags)
    return spans


def _whole_secrets(text: str, spans: list[tuple[str, int, int]]):
    """``spans`` in order, secrets widened to the whole run of letters and digits at both ends."""
    done = 0
    for kind, start, end in spans:
        if kind == "secret":
            if end <= done:
                continue
            while start > done and text[start - 1].isalnum():
                start -= 1
            while end < len(text) and text[end].isalnum():
                end += 1
            done = end
        yield kind, start, end


def _adds(span: tuple[str, int, int], known: list[tuple[str, int, int]]) -> bool:
    """Whether ``span`` meets no known span; a secret may hold one, such as digits that pass for a card."""
    if span[0] == "secret":
        known = [k for k in known if k[1] < span[1] or k[2] > span[2]]
    return _is_free(span, known)


def find_all(texts: list[str], tagger: DataTagger) -> tuple[list, list]:
    """Per text: the pattern spans, and those with the tagger's further spans added."""
    base = [pattern_spans(t) for t in texts]
    both = []
    for text, known, more in zip(texts, base, tagged_spans(texts, tagger)):
        new = [
            s for s in _whole_secrets(text, more)
            if (tagger.everywhere or _TELLING.search(text, s[1], s[2]))
            and _adds(s, known) and not _is_refused(s[0], text[s[1]:s[2]])
        ]
        both.append(sorted(known + new, key=lambda f: (f[1], TAGGED.index(f[0]))))
    return base, both


def personal_data(docs: DataFrame, text: Column, tagger: DataTagger) -> Column:
    """Struct of ``base`` (pattern spans) and ``spans`` (all), each an array of kind, start and end.

    Offsets count characters; the end is exclusive. NULL counts as an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @pandas_udf(f"base {SPANS}, spans {SPANS}")
    def run(texts: pd.Series) -> pd.DataFrame:
        base, spans = find_all([t or "" for t in texts], shared.value)
        return pd.DataFrame({"base": [_as_rows(s) for s in base], "spans": [_as_rows(s) for s in spans]})

    bounded_batches()
    return run(text)
