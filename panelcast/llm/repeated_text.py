"""Remove strings of 100 bytes that occur earlier in the corpus.

Every 100-byte string has an anchor: the 32 bytes in it with the smallest hash.
Neighbouring strings with one anchor form a piece, and equal strings lie in
pieces with equal anchors.  Pieces that equal an earlier piece are repeated as
a whole.  Pieces that share only their anchor with others are compared byte by
byte, through merged Burrows-Wheeler transforms.  All other pieces are unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored
from panelcast.llm.shingles import mixed
from panelcast.llm.suffix_merge import joined, repeated_places

LENGTH = 100
ANCHOR_BYTES = 32
#: Pieces are compared in pools of at least this many bytes; pieces with one anchor share a pool.
POOL_BYTES = 1 << 13

_PLACE_BITS = np.uint64(28)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def anchored_pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings of each piece, hash of its anchor and of all its bytes."""
    n = len(data)
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    letters = _LETTERS[np.frombuffer(data, np.uint8)]
    hashes, width = letters, 1
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + hashes[width:]
        width *= 2
    hashes = mixed(hashes)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    window, width = LENGTH - ANCHOR_BYTES + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
    last = np.append(first[1:] - 1, n - LENGTH)
    powers = np.full(n, _FACTOR, np.uint64).cumprod()
    sums = np.append(np.uint64(0), (letters * powers).cumsum())
    back = np.full(n, _INVERSE, np.uint64).cumprod()
    whole = mixed((sums[last + LENGTH] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return first, last, hashes[anchor[first]].view(np.int64), whole.view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def _pieces(texts: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            found = [anchored_pieces(t.as_py().encode()) for t in batch.column("text")]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), pa.int64())
            columns = [np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(4)]
            for start in range(0, len(rows), 1 << 16):
                part = slice(start, start + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows[part]), batch.column("version").take(rows[part]),
                     *[pa.array(c[part]) for c in columns[:2]], *[pa.array(c[part]) for c in columns[2:]]],
                    ["doc_id", "version", "first", "last", "anchor", "piece"])
    return texts.mapInArrow(cut, "doc_id long, version long, first long, last long, anchor long, piece long")


def _piece_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted pieces, each piece a row."""
    lists = wanted.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_list(F.struct("first", "last", "anchor")).alias("pieces"))

    def cut(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = row["text"].encode()
                out += [(p["anchor"], row["doc_id"], row["version"], p["first"], data[p["first"]:p["last"] + LENGTH])
                        for p in row["pieces"]]
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["anchor", "doc_id", "version", "first", "bytes"])


    return (texts.join(lists, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")))
            .select("doc_id", "version", "text", "pieces")
            .mapInArrow(cut, "anchor long, doc_id long, version long, first long, bytes binary"))


def repeated_runs(pool: list[tuple]) -> list[tuple]:
    """Runs of starts in ``(doc_id, version, first, bytes)`` rows whose strings start in an earlier row or place."""
    text = joined([row[3] for row in pool])
    places = repeated_places(text, LENGTH)
    starts = np.append(0, np.flatnonzero(text == 0)[:-1] + 1)
    owner = np.searchsorted(starts, places, "right") - 1
    new = np.append(True, (np.diff(places) != 1) | (np.diff(owner) != 0))[:len(places)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(places)) - 1
    return [(*pool[owner[h]][:2], int(pool[owner[h]][2] + places[h] - starts[owner[h]]),
             int(pool[owner[h]][2] + places[t] - starts[owner[h]])) for h, t in zip(heads, tails)]


def _compared(pieces: DataFrame) -> DataFrame:
    """Repeated starts among pieces that share an anchor."""
    def compare(batches):
        pool, held, anchor = [], 0, None
        for batch in batches:
            out = []
            for row in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                if held >= POOL_BYTES and row[0] != anchor:
                    out += repeated_runs(pool)
                    pool, held = [], 0
                if not pool or pool[-1] != row[1:]:  # rows that repeat a document are one document
                    pool.append(row[1:])
                    held += len(row[4])
                anchor = row[0]
            yield _runs(out)
        if pool:
            yield _runs(repeated_runs(pool))

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", F.asc_nulls_last("doc_id"), "version", "first")
            .mapInArrow(compare, "doc_id long, version long, first long, last long"))


def _runs(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "first", "last"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs of starts (``first`` to ``last``) of 100-byte strings that start earlier in the corpus as well.

    Earlier means in a smaller id, or before in the same text.  Texts without an id come last, texts that
    share an id follow one another in a fixed order, and rows that repeat id and text are one document.
    Even a passage found in every document makes up few of all pieces, so no anchor dominates a task.
    """
    texts = _texts(docs)
    same_anchor = Window.partitionBy("anchor")
    same_piece = Window.partitionBy("anchor", "piece").orderBy(F.asc_nulls_last("doc_id"), "version", "first")
    marked = stored(_pieces(texts).withColumn("copied", F.dense_rank().over(same_piece) > 1)
                    .withColumn("varied", F.min("piece").over(same_anchor) != F.max("piece").over(same_anchor))
                    .filter("copied or varied").drop("piece"), "repeated-pieces")
    copied = marked.filter("copied").select("doc_id", "version", "first", "last")
    return copied.union(_compared(_piece_bytes(texts, marked.filter("not copied").distinct())))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text: ``kept`` bytes, bytes removed and number of removed runs."""
    runs = repeated_strings(docs).groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))

    def remove(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = np.frombuffer(row["text"].encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for run in row["runs"] or ():
                    change[run["first"]] += 1
                    change[run["last"] + LENGTH] -= 1
                removed = change.cumsum()[:-1] > 0
                spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
                out.append((row["doc_id"], len(data), int(removed.sum()), spans, data[~removed].tobytes()))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (_texts(docs).join(runs, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")),
                              "left").select("doc_id", "text", "runs")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat earlier text, and a digest of the rest."""
    return without_repeats(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
