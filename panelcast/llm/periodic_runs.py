"""Stretches of a text that repeat the same words over and over.

The suffixes of a text's words are sorted, and the tree of their common
prefixes is walked from the deepest prefixes up.  Two places that meet in the
tree, with different words before them, are a maximal pair: they agree on just
the prefix where they meet.  If they are near for its length, the pair is a
whole run, and its distance is the period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table
from panelcast.llm.words import pieces

MIN_WORDS = 6
MIN_REPEATS = 4
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: A pair of places a run starts with agrees on at least this many words.
_COMMON = min(max(MIN_WORDS - p, (MIN_REPEATS - 1) * p) for p in range(1, MIN_WORDS))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, and how many words each suffix shares with the one before it."""
    n = len(codes)
    levels, step = [_ranks(codes) + 1], 1
    while levels[-1].max() < n:
        following = np.zeros(n, np.int64)
        following[:-step] = levels[-1][step:]
        levels.append(_ranks(levels[-1] * (n + 1) + following) + 1)
        step *= 2
    order = np.argsort(levels[-1])
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in reversed(levels[:-1]):
        step //= 2
        inside = (np.maximum(left, right) + step) <= n
        same = inside & (level[np.minimum(left, n - 1)] == level[np.minimum(right, n - 1)])
        common[1:] += same * step
        left, right = left + same * step, right + same * step
    return order, common


def maximal_pairs(order: Iterable[int], links: Iterable[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places ``(i, j, length)`` that agree on ``length`` words, but not on the word before or after.

    ``links`` says how many words each suffix shares with the next one; a 0 ends a subtree.  Each node of
    the prefix tree has the sorted list of its places.  When two nodes meet, the places of the shorter list
    look up their neighbours in the longer one, and those of one class, with equal words before them, form no
    pairs.  Places with another one between them repeat a shorter period and are left out.
    """
    waiting: list[tuple[list[int], int]] = []
    for place, link in zip(order, links):
        group = [place]
        while waiting and waiting[-1][1] >= link:
            other, length = waiting.pop()
            few, many = sorted((group, other), key=len)
            for i in few:
                at = bisect(many, i)
                if at and before[many[at - 1]] != before[i]:
                    yield many[at - 1], i, length
                if at < len(many) and before[many[at]] != before[i]:
                    yield i, many[at], length
            for i in few:
                insort(many, i)
            group = many
        if link:
            waiting.append((group, link))


def word_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a list of word numbers, by start and period.

    A run is at least ``MIN_WORDS`` long and ``MIN_REPEATS`` times its smallest period, and no
    neighbouring word continues it.
    """
    if len(codes) < MIN_WORDS:
        return []
    # Most texts repeat no stretch as long as a pair needs.  Equal stretches have equal sums.
    factors = np.arange(1, _COMMON + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    ends = len(codes) - _COMMON + 1
    sums = np.sort(sum(codes[i:ends + i].astype(np.uint64) * factors[i] for i in range(_COMMON)))
    if not (sums[1:] == sums[:-1]).any():
        return []
    order, common = sorted_suffixes(codes)
    links = np.append(common[1:], 0)
    links[links < _COMMON] = 0
    inner = (links > 0) | (common >= _COMMON)
    runs: dict[tuple[int, int], int] = {}
    for i, j, length in maximal_pairs(order[inner].tolist(), links[inner].tolist(), [-1, *codes[:-1].tolist()]):
        period = j - i
        if length >= (MIN_REPEATS - 1) * period and length + period >= MIN_WORDS:
            span = i, length + period
            runs[span] = min(period, runs.get(span, period))
    return sorted((start, length, period) for (start, length), period in runs.items())


def repeated_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """For each of ``n`` words, whether a run holds it after the run's first period."""
    depth = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return np.cumsum(depth)[:n] > 0


class _Numbers(dict):
    """Numbers for words, in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and its words joined by one space with each run cut to its first period.

    Words are compared as written.  Null and empty texts have no runs and an empty text.  Rows are judged
    one by one, so repeated rows and null ids stay as they are.
    """
    def collapsed(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text"):
                numbers = _Numbers()
                parts = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                         for words in map(bytes.split, pieces(text.as_py() or b""))]
                codes = np.concatenate(parts) if parts else np.zeros(0, np.int64)
                runs = word_runs(codes)
                words = list(numbers)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(map(words.__getitem__, codes[~repeated_words(len(codes), runs)].tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, _RUNS), pa.array(texts, pa.binary())], ["doc_id", "runs", "text"])
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(collapsed, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary")
            .withColumn("text", F.col("text").cast("string")))


def most_repeated(runs: Column) -> Column:
    """The run with the most repeats of its period, compared exactly; of equal ones the first and shortest."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best["length"] * run["period"] >= run["length"] * best["period"], best).otherwise(run)
    return F.reduce(runs, F.get(runs, 0), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per text: number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    best = most_repeated(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), "runs", "text",
                                      best.alias("best")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of repeated words in every document."""
    return run_report(read_corpus_table(spark, root, "documents"))
