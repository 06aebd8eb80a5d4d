"""Find benchmark items inside documents with SimHash windows.

A document is read in windows as long as each benchmark item.  A window and an
item are candidates if their 64-bit SimHash fingerprints differ in at most
``RADIUS`` bits.  Cut into ``RADIUS + 1`` blocks, two such fingerprints agree in
one block at least, so an equality join on blocks misses none of them.  The
exact similarity of the weighted shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Windows of similarity 0.75 differ from the item in about 11 of 64 bits; 21 is three deviations above.
RADIUS = 21

_BLANKS = " \t\n\x0b\x0c\r"


def _texts(rows: DataFrame, key: str) -> DataFrame:
    """Words in lower case and number of shingles; rows without words or without an id are left out.

    A text of fewer than five words has one shingle, the whole text.
    """
    trimmed = F.btrim(F.lower("text"), F.lit(_BLANKS))
    return (rows.select(F.col(key), trimmed.alias("text")).filter((F.col("text") != "") & F.col(key).isNotNull())
            .select(key, F.xxhash64("text").alias("version"), F.split("text", r"[\x20\x09-\x0D]+").alias("words"))
            .withColumn("shingles", F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))))


def _shingle_words(position: Column) -> list[Column]:
    return [F.get("words", position + i) for i in range(SHINGLE_WORDS)]


def _exploded(texts: DataFrame) -> DataFrame:
    """One row per shingle with its position and hash; ``words`` stays at hand for the exact comparison."""
    return (texts.withColumn("position", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1)))
            .withColumn("hash", F.xxhash64(*_shingle_words(F.col("position")))))


def simhash(rows: DataFrame, *keys: str) -> DataFrame:
    """64-bit SimHash of the ``hash`` values of each group, repeated ones counting again.

    Each sum counts two bits at once, in its lower and its upper half.
    """
    pair = F.lit((1 << 32) + 1)
    counts = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(pair)).alias(f"bits_{i}") for i in range(32)]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("total"), *counts)
    fingerprint = F.lit(0).cast("long")
    for i in range(32):
        low = F.col(f"bits_{i}").bitwiseAND((1 << 32) - 1)
        high = F.shiftrightunsigned(f"bits_{i}", 32)
        for bit, ones in ((i, low), (i + 32, high)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            fingerprint = fingerprint.bitwiseOR(F.when(ones * 2 > F.col("total"), F.lit(value)).otherwise(0))
    return sums.select(*keys, fingerprint.alias("fingerprint"))


def _blocks(radius: int = RADIUS) -> Column:
    """The fingerprint cut into ``radius + 1`` numbered blocks."""
    count = radius + 1
    edges = [64 * i // count for i in range(count + 1)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
                 .alias("bits")) for i, (low, high) in enumerate(zip(edges, edges[1:]))]))


def _needed(item_shingles: Column, window_shingles: Column) -> Column:
    """Shingles that an item and a window must share to be similar enough."""
    return F.ceil((item_shingles + window_shingles) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9).cast("int")


def _windows(hits: DataFrame, lengths: list[int]) -> DataFrame:
    """Item-sized windows in which enough shingles occur in the benchmark at all.

    Other windows can't reach the similarity with any item.  ``start`` and ``size`` count shingles; a
    document shorter than an item is one window.
    """
    found = (hits.groupBy("doc_id", "version", "shingles")
             .agg(F.sort_array(F.collect_set("position")).alias("at"))
             .withColumn("item_shingles", F.explode(F.array(*[F.lit(n) for n in lengths])))
             .withColumn("size", F.least("item_shingles", "shingles"))
             .withColumn("needed", _needed(F.col("item_shingles"), F.col("size")))
             .filter(F.size("at") >= F.col("needed"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("at") - F.col("needed"))))
             .withColumn("first", F.get("at", F.col("i")))
             .withColumn("last", F.get("at", F.col("i") + F.col("needed") - 1))
             .withColumn("previous", F.when(F.col("i") > 0, F.get("at", F.col("i") - 1)).otherwise(-1))
             .filter(F.col("last") - F.col("first") < F.col("size")))
    # The first hit of a window lies at most size - needed shingles after its start.
    earliest = F.greatest(F.col("last") - F.col("size") + 1, F.col("previous") + 1, F.lit(0))
    latest = F.least("first", F.col("shingles") - F.col("size"))
    return (found.withColumn("from", earliest).withColumn("to", latest).filter("`from` <= `to`")
            .withColumn("start", F.explode(F.sequence("from", "to")))
            .select("doc_id", "version", "start", "size", "item_shingles"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each benchmark item it contains, the best window and its similarity.

    Similarity is the weight of common shingles over that of all shingles of item and window, a shingle
    weighing as often as it occurs.  Texts without words and rows without an id match nothing; rows that
    repeat count once.
    """
    items = stored(_exploded(_texts(benchmark, "item_id").distinct()).select(
        "item_id", "version", "shingles", "hash", F.concat_ws(" ", *_shingle_words(F.col("position"))).alias("shingle")),
        "benchmark-shingles")
    lengths = sorted(r["shingles"] for r in items.select("shingles").distinct().collect())
    if not lengths:
        lengths = [1]
    known = items.select(F.col("hash").alias("known"), "shingle").distinct()
    texts = _texts(docs, "doc_id")
    exact = F.concat_ws(" ", *_shingle_words(F.col("position"))) == F.col("shingle")
    exploded = _exploded(texts)
    hits = stored(exploded.join(known, (exploded["hash"] == known["known"]) & exact)
                  .select("doc_id", "version", "shingles", "position", "hash").distinct(), "benchmark-hits")

    windows = stored(_windows(hits, lengths), "windows")
    near = windows.select("doc_id", "version").distinct()
    hashes = _exploded(texts.join(near, ["doc_id", "version"], "left_semi")).groupBy("doc_id", "version").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("position", "hash"))), lambda x: x["hash"]).alias("hashes"))
    keys = ["doc_id", "version", "start", "size", "item_shingles"]
    inside = windows.join(hashes, ["doc_id", "version"]).select(
        *keys, F.explode(F.slice("hashes", F.col("start") + 1, F.col("size"))).alias("hash"))
    prints = simhash(inside, *keys).select(*keys, "fingerprint", _blocks().alias("b")).select("*", "b.*").drop("b")
    item_prints = (simhash(items, "item_id", "version", "shingles")
                   .select("item_id", F.col("version").alias("item_version"), F.col("shingles").alias("item_shingles"),
                           F.col("fingerprint").alias("item_fingerprint"), _blocks().alias("b"))
                   .select("*", "b.*").drop("b"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    candidates = stored(prints.join(item_prints, ["item_shingles", "block", "bits"]).filter(close)
                        .select(*keys, "item_id", "item_version").distinct(), "window-candidates")

    weights = items.groupBy("item_id", F.col("version").alias("item_version"), "hash").agg(F.count("*").alias("weight"))
    common = (candidates.join(hits.select("doc_id", "version", "position", "hash"), ["doc_id", "version"])
              .filter((F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("size")))
              .groupBy(*keys, "item_id", "item_version", "hash").agg(F.count("*").alias("times"))
              .join(weights, ["item_id", "item_version", "hash"])
              .groupBy(*keys, "item_id", "item_version").agg(F.sum(F.least("times", "weight")).alias("common")))
    similarity = F.col("common") / (F.col("size") + F.col("item_shingles") - F.col("common"))
    return (common.withColumn("similarity", similarity).filter(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size"))
                                              .alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"),
                    (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words")))



def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return contaminated_passages(read_corpus_table(spark, root, "documents"),
                                 read_corpus_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, columns unchanged."""
    leaks = stored(contaminated_passages(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
