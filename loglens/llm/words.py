"""Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""

from __future__ import annotations

import re

#: Every other ASCII character becomes a space.
_TO_WORDS = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32
    for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str) -> list[bytes]:
    """The words as UTF-8."""
    return text.encode().translate(_TO_WORDS).split()


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Start and end of each word in the text, in code points."""
    return [match.span() for match in _WORD.finditer(text)]
