"""Words of texts as bytes: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator

# Every byte that parts words becomes a space; bytes from 128 up belong to characters beyond ASCII.
_TABLE = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
_SPACES = re.compile(rb"  +")
# Memory for remembered words, about, in each task; beyond it they are forgotten.
CACHE_BYTES = 200 << 20


def stored_bytes(words: Collection[str]) -> int:
    """About the memory that words take as keys of a dictionary, with a small value each."""
    return sum(map(sys.getsizeof, words)) + 150 * len(words)


def word_line(text: bytes | None) -> bytes:
    """The words of a UTF-8 text with one space before each and one after the last; a single space if there are none."""
    return _SPACES.sub(b" ", b" " + (text or b"").translate(_TABLE) + b" ")


def word_blocks(line: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a :func:`word_line` in lists made of about ``size`` bytes, so that a long text isn't split at once."""
    at = 0
    while at < len(line) - 1:
        end = line.find(b" ", min(at + size, len(line) - 1))
        yield line[at:end].split()
        at = end
