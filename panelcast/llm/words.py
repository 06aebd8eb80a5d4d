"""Words and letter runs of whole texts, read piece by piece so that long texts need little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, cut before white space only."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        stop = space.start() if space else len(text)
        yield text[start:stop]
        start = stop
