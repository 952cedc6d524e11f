"""Fast word splitting on UTF-8 bytes.

Lower-casing touches the letters A to Z only, so it never changes the length or
the meaning of a multi-byte character.
"""

from __future__ import annotations

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_WORD_BYTES = frozenset(range(48, 58)) | frozenset(range(97, 123)) | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every byte that is no letter or digit into a space.
WORDS_ONLY = bytes(b if b in _WORD_BYTES else 32 for b in LOWER)


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space, punctuation included."""
    return text.encode().translate(LOWER).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(WORDS_ONLY).split() if text else []
