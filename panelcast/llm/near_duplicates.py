"""Near-duplicate documents by circulant MinHash.

Two permutations give a whole signature.  The first scatters the shingles over
the circle of 32-bit numbers.  The second, shifted by one step per coordinate,
ranks them, and the smallest rank is the coordinate.  Documents that agree on
a band of coordinates are candidates, and their full shingle sets decide.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored
from panelcast.llm.components import connected_components
from panelcast.llm.shingles import WordHashes, mixed, shingle_set

#: Two sets of similarity 0.75 share no band with probability (1 - 0.75**4)**32, about 5 in a million.
BANDS, BAND_ROWS = 32, 4
SIMILARITY_PERCENT = 75
#: Each coordinate is also kept as four bits.  At similarity 0.75, 30 of 128 differ; 53 is almost five deviations more.
SKETCH_BITS, MAX_DIFFERENT = 4, 53
#: Sizes of sets within one class differ by at most this factor.
SIZE_STEP = 1.05
_BLOCK = 512


def _ranked(x: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one scramble of 32-bit numbers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, length: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash of a set: coordinate k is the least rank of its shingles moved k steps on."""
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    scattered = mixed(shingles).astype(np.uint32)
    for start in range(0, len(scattered), _BLOCK):
        np.minimum(least, _ranked(scattered[start:start + _BLOCK] + shifts).min(axis=1), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature; keys of different bands differ."""
    rows = coordinates.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mixed(key + rows[:, i])
    return key.view(np.int64)


def sketch(coordinates: np.ndarray) -> np.ndarray:
    """The lowest four bits of each coordinate, packed into 64-bit numbers."""
    low = (coordinates & 15).astype(np.uint8)
    return (low[0::2] | low[1::2] << 4).view(np.int64)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Set size, digest of the whole set, band keys and signature sketch of each document."""
    def fingerprints(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                coordinates = signature(shingles) if len(shingles) else None
                bands.append(None if coordinates is None else band_keys(coordinates))
                sketches.append(None if coordinates is None else sketch(coordinates))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])
    return docs.select("doc_id", "text").mapInArrow(
        fingerprints, "doc_id long, n_shingles long, digest binary, bands array<long>, "
                      "sketch array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            values = [shingle_set(text.as_py(), hashes).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.int64()))],
                                             ["node", "shingles"])
    return docs.select("doc_id", "text").mapInArrow(sets, "node long, shingles array<long>")


def _similar(common: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with so many in common are similar enough."""
    return common * 100 >= (n + m - common) * SIMILARITY_PERCENT


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``(a, b)`` whose full sets are similar enough."""
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .filter(_similar(F.size(F.array_intersect("left", "right")), F.size("left"), F.size("right")))
            .select("a", "b"))


def _promising() -> Column:
    """False for pairs that set sizes or signatures rule out."""
    def different(i: int) -> Column:
        bits = F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    words = BANDS * BAND_ROWS * SKETCH_BITS // 64
    return _similar(F.least("n", "m"), F.col("n"), F.col("m")) & (sum(map(different, range(words))) <= MAX_DIFFERENT)


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / math.log(SIZE_STEP)).cast("int")


def _links_to_centres(members: DataFrame, traits: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare each node once, with the most central node that it meets most often.

    Copies of a text resemble the text more than each other, so it meets more nodes than they do.
    """
    crowds = members.groupBy("a").agg(F.sum("size").alias("met"))
    centres = members.join(crowds, "a").groupBy("bucket").agg(F.max_by("a", "met").alias("b"))
    nearest = (members.join(centres, "bucket").filter("a != b").groupBy("a", "b").agg(F.count("*").alias("times"))
               .groupBy("a").agg(F.max_by("b", "times").alias("b")))
    traits = traits.drop("bands")
    pairs = (nearest.join(traits, "a").join(traits.toDF("b", "m", "other_sketch"), "b").filter(_promising())
             .select("a", "b"))
    return _confirmed(pairs, sets)


def _links_between_components(members: DataFrame, traits: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Compare nodes that share a bucket but no component so far.

    Shingles that no other of these nodes has (not used for ids with several texts) limit how similar a node can be to any of them, and so which
    sizes its partners can have.  Bucket and size class together are the key of the join.  An altered copy
    thus does not meet the thousands of other copies of its text that it cannot be similar to.  Of all buckets
    that two nodes share, only the first one lists them as a pair.
    """
    placed = stored(members.select("bucket", "a").join(found.withColumnRenamed("node", "a"), "a", "left")
                    .withColumn("component", F.coalesce("component", "a")), "placed")
    main = (placed.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
            .agg(F.max_by("component", "size").alias("main"), F.count("*").alias("parts")).filter("parts > 1"))
    undecided = stored(placed.join(main.drop("parts"), "bucket"), "undecided")

    nodes = (traits.join(undecided, "a", "left_semi").groupBy("a").agg(F.count("*").alias("sets"))
             .withColumnRenamed("a", "node"))
    own = (sets.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("node").alias("a"), F.count("*").alias("nodes")).filter("nodes = 1")
           .groupBy("a").agg(F.count("*").alias("own")))
    single = own.join(nodes.filter("sets = 1"), F.col("a") == F.col("node"), "left_semi")
    known = stored(traits.join(undecided, "a", "left_semi").join(single, "a", "left")
                   .withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0))).drop("own"), "shared-shingles")

    undecided = undecided.join(known, "a")
    least = F.ceil(F.col("n") * SIMILARITY_PERCENT / 100)
    most = F.floor(F.col("shared") * (100 + SIMILARITY_PERCENT) / SIMILARITY_PERCENT) - F.col("n")
    others = undecided.filter("component != main").filter(least <= most).select(
        "bucket", F.explode(F.sequence(_size_class(least), _size_class(most))).alias("size_class"),
        F.col("a").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("other_sketch"),
        F.col("component").alias("other"), F.col("shared").alias("other_shared"),
        F.col("bands").alias("other_bands"))
    first_shared = F.get(F.array_intersect("bands", "other_bands"), F.lit(0))
    pairs = (undecided.withColumn("size_class", _size_class(F.col("n"))).join(others, ["bucket", "size_class"])
             .filter((F.col("component") != F.col("other"))
                     & _similar(F.least("shared", "other_shared"), F.col("n"), F.col("m")) & _promising()
                     & (F.col("bucket") == first_shared))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return _confirmed(pairs, sets)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Set size, smallest reachable id and whether it is the document's own, for each row of ``docs``.

    Equal sets are one node, so copies never pair up.  Each node is first compared with one central node.
    That joins the large groups, whose members resemble a common original.  Only nodes that share a bucket
    but no component after that are compared with each other.

    Null and empty texts are linked with nothing.  Rows that share an id are one document.  Rows without
    an id join no group: their component is null and they are kept.
    """
    prints = stored(_fingerprints(docs), "fingerprints")
    first = prints.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    rows = stored(prints.join(first, "digest", "left").select(
        "doc_id", "n_shingles", "node", "sketch",
        F.when(F.col("doc_id") == F.col("node"), F.col("bands")).alias("bands")), "set-nodes")

    banded = rows.select(F.col("node").alias("a"), F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("a").alias("low"), F.max("a").alias("high"))
              .filter("low < high").drop("low", "high"))
    members = stored(banded.join(shared, "bucket"), "buckets")
    nodes = stored(members.select("a").distinct(), "nodes")
    traits = stored(rows.filter("bands is not null").join(nodes, F.col("node") == F.col("a"), "left_semi")
                    .select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), "sketch", "bands"),
                    "traits")
    sets = stored(_shingle_sets(docs.join(nodes, docs["doc_id"] == nodes["a"], "left_semi")), "shingle-sets")

    links = stored(_links_to_centres(members, traits, sets), "links")
    found = connected_components(links)
    more = stored(_links_between_components(members, traits, sets, found), "links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    component = F.coalesce("component", "node", "doc_id")
    return (rows.select("doc_id", "n_shingles", "node").join(found, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, columns unchanged; of rows that share a kept id, one stays."""
    groups = stored(near_duplicate_groups(docs), "groups").filter("doc_id is not null")
    dropped = groups.filter("not kept").select("doc_id").distinct()
    repeated = groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return (left.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .union(left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])))
