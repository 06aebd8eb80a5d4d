"""Repeated strings of a set of byte pieces, from merged Burrows-Wheeler transforms.

Pieces are sorted in small shards.  Each refinement step of the merge sorts the
interleaved suffixes of all shards by one more byte, using nothing but the
transforms, and notes where neighbours stop to agree.  After ``length`` steps,
suffixes without a border between them share their first ``length`` bytes.
"""

from __future__ import annotations

import numpy as np

SHARD_BYTES = 1 << 12


def joined(pieces: list[bytes]) -> np.ndarray:
    """Bytes as numbers from 1, with a 0 after each piece."""
    return np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.uint16) + 1, np.uint16(0)) for p in pieces])


def shard_transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte before each suffix, and its place, in suffix order; each 0 counts as a letter of its own."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), text + np.int64(ends.sum()))
    step = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:]
        key = rank * (np.int64(rank.max()) + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0)) + 1
        if rank[order[-1]] == len(text):
            return text[order - 1], order
        step *= 2


def repeated_places(text: np.ndarray, length: int, shard_size: int = SHARD_BYTES) -> np.ndarray:
    """Places in ``joined`` pieces where a string of ``length`` bytes starts that also starts earlier."""
    ends = np.flatnonzero(text == 0) + 1
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(shard_size, len(text), shard_size))], len(text)))
    shards = [(start, shard_transform(text[start:stop])) for start, stop in zip(np.append(0, cuts), cuts)]
    before = np.concatenate([s[0] for _, s in shards])
    places = np.concatenate([s[1] + start for start, s in shards])
    # ``source`` says which shard the next suffix in the merged order comes from.
    source = np.repeat(np.arange(len(shards), dtype=np.uint16 if len(shards) < 1 << 16 else np.int64),
                       [len(s[0]) for _, s in shards])
    block = np.zeros(len(text), np.int32)
    letters = np.empty_like(before)
    n_ends = len(ends)
    for _ in range(length):
        letters[np.argsort(source, kind="stable")] = before
        order = np.argsort(letters, kind="stable")
        source, old, letter = source[order], block[order], letters[order]
        source[:n_ends].sort()
        border = (letter[1:] != letter[:-1]) | (old[1:] != old[:-1])
        border[:n_ends] = True
        block = np.append(np.int32(0), np.cumsum(border, dtype=np.int32))
    merged = np.empty_like(places)
    merged[np.argsort(source, kind="stable")] = places
    first = np.minimum.reduceat(merged, np.flatnonzero(np.append(True, block[1:] != block[:-1])))
    return np.sort(merged[merged != first[block]])
