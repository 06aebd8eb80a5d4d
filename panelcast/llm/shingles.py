"""Sets of five-word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5
#: Words whose hash a worker remembers at once.
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, computed once per worker and the same in all of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def text_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; bytes methods leave all other letters as they are."""
    return (text or "").encode().lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingles of a text, sorted.  A shorter text is one shingle; one without words has none."""
    words = text_words(text)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(codes))
    if not width:
        return codes
    out = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + codes[i:len(codes) - width + 1 + i])
    return np.unique(out)
