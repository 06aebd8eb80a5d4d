"""Near duplicates by SimHash fingerprints, found with a Golay code.

A fingerprint is cut into three segments.  If two fingerprints differ in two
bits at most, then one segment is equal and the next one, in a circle, differs
in one bit at most.  The second part is matched with the binary Golay code:
a segment is decoded to all codewords up to four bits away, one or six of them,
and segments up to two bits apart always have such a codeword in common.
"""

from __future__ import annotations

import itertools
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import read_corpus_table, stored
from panelcast.llm.components import connected_components
from panelcast.llm.words import pieces

SHINGLE_WORDS = 3
#: Lengths of the three segments, lowest bits first.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code: 23 bits, 12 of them free, words 7 or more bits apart.
GENERATOR = 0b110001110101
SEED = 42


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit numbers have each bit set."""
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        # One bit of each of the eight bytes; a byte holds the sum of 255 of them.
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), np.arange(0, len(hashes), 255))
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: bytes | None) -> int:
    """The bits set in over half of the hashes of a text's three-word shingles, repeats included.

    A-Z count as a-z.  A shorter text is one shingle; one without words has the fingerprint 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in pieces((text or b"").lower()):
        words += piece.split()
        if len(words) >= SHINGLE_WORDS:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64,
                                 len(words) - SHINGLE_WORDS + 1)
            ones += set_bits(hashes)
            total += len(hashes)
            words = words[1 - SHINGLE_WORDS:]
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator; 0 for codewords."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


@cache
def nearby_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, how many codewords are up to four bits away, and the bits that lead to them."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(23), n)])
    remainders = syndrome(patterns)
    order = np.argsort(remainders, kind="stable")
    counts = np.bincount(remainders, minlength=1 << 11)
    table = np.zeros((1 << 11, counts.max()), np.int64)
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[remainders[order], place] = patterns[order]
    return counts, table


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the place of the fingerprint each key belongs to.

    A key holds one whole segment and the number of a codeword near the next segment.
    """
    counts, table = nearby_patterns()
    cuts = np.cumsum((0, *SEGMENTS))
    parts = [(fingerprints >> np.uint64(a)).astype(np.int64) & ((1 << b - a) - 1) for a, b in itertools.pairwise(cuts)]
    keys, owners = [], []
    for turn, part in enumerate(parts):
        following = parts[(turn + 1) % len(parts)]
        remainder = syndrome(following)
        codewords = following[:, None] ^ table[remainder]
        given = np.arange(table.shape[1]) < counts[remainder][:, None]
        # The 12 highest bits of a codeword tell it from all others.
        keys.append(((turn << 22 | part)[:, None] << 12 | codewords >> 11)[given])
        owners.append(np.nonzero(given)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _fingerprints(docs: DataFrame) -> DataFrame:
    def prints(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        prints, "doc_id long, fingerprint long")


def _keyed(fingerprints: DataFrame) -> DataFrame:
    def keyed(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            keys, owners = segment_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], ["key", "fingerprint"])
    return fingerprints.mapInArrow(keyed, "key long, fingerprint long")


def _links(candidates: DataFrame) -> DataFrame:
    """Links between candidates that differ in two bits at most.

    Such two, and no others, have a number in common that is at most one bit from each.  At most 65
    candidates are that near to a number, so even large groups of similar texts need no long comparisons.
    """
    near = [F.col("fingerprint").bitwiseXOR(F.lit(0 if i is None else i - (i >> 63 << 64)))
            for i in (None, *(1 << b for b in range(64)))]
    same = Window.partitionBy("number").orderBy("fingerprint")
    return (candidates.select("fingerprint", F.explode(F.array(*near)).alias("number"))
            .select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(same).alias("b"))
            .filter("b is not null").distinct())


def similar_hash_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint, and the smallest id reachable over links of at most two differing bits, for each row.

    Equal fingerprints are compared once.  Null and empty texts have the fingerprint 0 and are linked
    like any other.  Rows that share an id are judged by their own texts.  A row without an id joins
    groups but names none; a group of such rows alone has a null ``component_id``.
    """
    prints = stored(_fingerprints(docs), "fingerprints")
    keyed = stored(_keyed(prints.select("fingerprint").distinct()), "segment-keys")
    shared = (keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low != high").select("key"))
    candidates = keyed.join(shared, "key", "left_semi").select("fingerprint").distinct()
    groups = connected_components(_links(candidates)).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    placed = stored(least.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "placed")
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return similar_hash_groups(read_corpus_table(spark, root, "documents"))
