"""Byte-level BPE encoding and decoding of whole texts, long ones by tree concatenation.

A long text is halved until its pieces are short, the pieces are encoded in
parallel, and neighbours are joined pairwise. Only a window around each join is
encoded again; it grows until its tokens agree with those on both sides, which
makes the result equal to encoding the text in one go.

Byte-level BPE never merges across the words its split pattern finds, so the
tokens of a word are computed once and remembered.
"""

from __future__ import annotations

import json
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from lendscope.llm.storage import bounded_batches

PIECE_CHARS = 8192
_REMEMBERED_WORDS = 400_000
_SLICE_ROWS = 32

#: Split pattern of the tokenizer's byte-level words.
_WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_FIRST_WINDOW = 16

_SPACE = np.isin(np.arange(256), [10, 32])
_SOLID = (np.arange(256) > 32) & (np.arange(256) < 127)
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


@cache
def byte_values() -> dict[str, int]:
    """Byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encoder and decoder for one tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str, piece_chars: int = PIECE_CHARS) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece_chars = piece_chars
        special = {t["id"]: t["content"] for t in json.loads(definition).get("added_tokens", [])}
        self.special = list(special.values())
        values = byte_values()
        self.token_bytes = np.array([
            (special[i].encode() if i in special else bytes(values[c] for c in self.tokenizer.id_to_token(i) or ""))
            for i in range(self.tokenizer.get_vocab_size())
        ], dtype=object)
        self.lengths = np.array([len(b) for b in self.token_bytes])
        self.known: dict[str, bytes] = {}

    def _encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of short texts; words not met before are encoded in one parallel batch."""
        # A special token may cut through words, so texts with one are treated as a single word.
        words = [[t] if any(s in t for s in self.special) else _WORDS.findall(t) for t in texts]
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in set(chain.from_iterable(words)) if w not in self.known]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, dtype=np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype=np.int32) for w in words]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text of any length."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        encoded = self._encode_pieces([t if len(t) <= self.piece_chars else "" for t in texts])
        return [e if len(t) <= self.piece_chars else self.encode_long(t) for t, e in zip(texts, encoded)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.token_bytes[ids]).decode("utf-8", "replace")

    def encode_long(self, text: str) -> np.ndarray:
        """Ids of a long text: halves are encoded in parallel and joined pairwise."""
        pieces = [text]
        while max(map(len, pieces)) > self.piece_chars:
            pieces = [half for p in pieces for half in (p[:len(p) // 2], p[len(p) // 2:]) if half]
        groups = (pieces[i:i + _SLICE_ROWS] for i in range(0, len(pieces), _SLICE_ROWS))
        parts = [(p.encode(), ids) for group in groups for p, ids in zip(group, self._encode_pieces(group))]
        while len(parts) > 1:
            pairs = [self._join(*parts[i:i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0][1]

    def _join(self, left: tuple, right: tuple) -> tuple[bytes, np.ndarray]:
        data, middle = left[0] + right[0], len(left[0])
        left_cuts = np.concatenate([[0], np.cumsum(self.lengths[left[1]])])
        right_cuts = middle + np.concatenate([[0], np.cumsum(self.lengths[right[1]])])
        size = _FIRST_WINDOW
        while True:
            first, last = max(0, len(left[1]) - size), min(len(right[1]), size)
            start, end = left_cuts[first], right_cuts[last]
            whole_left, whole_right = first == 0, last == len(right[1])
            if not (_inside_character(data, start) or _inside_character(data, end)):
                ids = self._encode_pieces([data[start:end].decode()])[0]
                cuts = start + np.concatenate([[0], np.cumsum(self.lengths[ids])])
                a = start if whole_left else _agreed(data, left_cuts[first:], cuts, start, middle)
                b = end if whole_right else _agreed(data, right_cuts[:last + 1], cuts, middle, end)
                if a is not None and b is not None:
                    return data, np.concatenate([
                        left[1][:np.searchsorted(left_cuts, a)],
                        ids[np.searchsorted(cuts, a):np.searchsorted(cuts, b)],
                        right[1][np.searchsorted(right_cuts, b):],
                    ])
            size *= 2


def _inside_character(data: bytes, at: int) -> bool:
    return at < len(data) and data[at] & 0xC0 == 0x80


def _agreed(data: bytes, cuts: np.ndarray, window_cuts: np.ndarray, low: int, high: int) -> int | None:
    """A byte position between ``low`` and ``high`` where both token sequences may be spliced, if they agree.

    A space after a visible character always starts a new word, so tokens on either
    side of it do not depend on each other. In a run of letters without spaces it
    is enough that both sequences have one whole token in common: BPE tokens that
    are right next to each of their neighbours are right throughout.
    """
    shared = np.intersect1d(cuts, window_cuts, assume_unique=True)
    shared = shared[(shared > low) & (shared < high)]
    if not len(shared):
        return None
    values = np.frombuffer(data, dtype=np.uint8)
    sure = shared[_SPACE[values[shared]] & _SOLID[values[shared - 1]]]
    if len(sure):
        return int(sure[len(sure) // 2])
    if _LETTER[values[max(0, low - 1):high + 1]].all():
        following = np.searchsorted(cuts, shared) + 1
        window_following = np.searchsorted(window_cuts, shared) + 1
        inside = (following < len(cuts)) & (window_following < len(window_cuts))
        common = shared[inside][cuts[following[inside]] == window_cuts[window_following[inside]]]
        if len(common):
            return int(common[len(common) // 2])
    return None


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file as text, from any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task with the words it remembers."""
    return TextEncoder(definition)


def _encoded(encoder: TextEncoder, texts: pa.Array) -> list[np.ndarray]:
    rows = []
    for start in range(0, len(texts), _SLICE_ROWS):
        rows += encoder.encode_all([t or "" for t in texts.slice(start, _SLICE_ROWS).to_pylist()])
    return rows


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """Token ids of a text column as an array; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _id_lists(_encoded(_encoder(shared.value), texts))

    bounded_batches()
    return run(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """Text of a column of token ids; NULL stays NULL."""
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        texts = (encoder.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else None for r in rows)
        return pa.array(texts, pa.string())

    bounded_batches()
    return run(ids)


def round_trip(spark: SparkSession, text: Column, definition: str) -> Column:
    """Struct of the token ids of a text column and the text decoded from them; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(definition)

    @arrow_udf("ids array<int>, decoded string")
    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        rows = _encoded(encoder, texts)
        decoded = pa.array(map(encoder.decode, rows), pa.string())
        return pa.StructArray.from_arrays([_id_lists(rows), decoded], ["ids", "decoded"])

    bounded_batches()
    return run(text)
