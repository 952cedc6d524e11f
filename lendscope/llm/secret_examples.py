"""Labelled examples of secrets: made-up credentials set into real text.

Secrets follow no fixed pattern, so a tagger has to learn them from examples. Real ones
are rarely labelled and should not be passed around, so random ones are set between the
words of a text, with and without a name, in the usual notations.
"""

from __future__ import annotations

import random
import re
import string

_NAMES = ["token", "secret", "password", "api_key", "access_key", "client_secret", "auth", "key"]
_NOTATIONS = ['{} = "{}"', "{}='{}'", "{}: {}", '"{}": "{}"', "{}={}"]
_ALPHABETS = ["0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits]
_LENGTHS = [20, 24, 32, 40, 48, 64]

#: Values given to a name that says they are secret; letters and digits in one run.
_NAMED = re.compile(
    r"""(?i)(?:token|secret|password|passwd|api_?key|access_?key|auth)["']?\s{0,3}[:=]\s{0,3}["']?"""
    r"""(?=[a-z+/_-]{0,60}[0-9])(?=[0-9+/_-]{0,60}[a-z])([a-z0-9+/_-]{16,})"""
)


def named_secrets(text: str) -> list[tuple[str, int, int]]:
    """``("secret", start, end)`` of values that stand beside a telling name."""
    return [("secret", *m.span(1)) for m in _NAMED.finditer(text)]


def with_secret(text: str, seed: int) -> str:
    """``text`` with one made-up secret between two of its words; equal seeds give equal texts."""
    rng = random.Random(seed)
    alphabet = rng.choice(_ALPHABETS)
    value = "".join(rng.choices(alphabet, k=rng.choice(_LENGTHS) - 2)) + rng.choice("0123456789") + rng.choice(alphabet[10:16])
    gaps = [m.start() for m in re.finditer(" ", text)]
    at = rng.choice(gaps) if gaps else len(text)
    return f"{text[:at]} {rng.choice(_NOTATIONS).format(rng.choice(_NAMES[:-1]), value)} {text[at:].lstrip(' ')}"
