"""Groups of spelling variants among the frequent words of a corpus.

Words one edit apart share their first or their last half, so the sorted
vocabulary is dealt out by halves.  Within such a list each word is compared
with all later ones.  Rows of the edit matrix are kept for as many letters as
a word shares with the one before it, and when a prefix is more than one edit
away, all words with that prefix are skipped.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored
from panelcast.llm.words import pieces

MIN_LETTERS = 6
MIN_COUNT = 5
#: The usual form of a word occurs at least this many times as often.
DOMINANCE = 5
#: Letters of a lower-cased text as UTF-8: a-z and U+00C0 to U+00FF.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LETTERS)
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000


def frequent_words(docs: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times or more (``word``, ``n``)."""
    def counted(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in pieces((text.as_py() or b"").lower()):
                    counts.update(_LETTERS.findall(piece))
                    if len(counts) > COUNTED_WORDS:
                        yield _counts(counts)
                        counts = Counter()
        yield _counts(counts)
    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT))


def _counts(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                       pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places ``i < j`` of sorted, distinct words that differ by one inserted, deleted or replaced letter."""
    shared = [0] + [len(os.path.commonprefix(pair)) for pair in itertools.pairwise(words)] + [-1]
    later, open_ = [0] * len(shared), []  # for each place, the next one that shares fewer letters
    for j, common in enumerate(shared):
        while open_ and shared[open_[-1]] > common:
            later[open_.pop()] = j
        open_.append(j)
    for i, query in enumerate(words):
        letters = query + "\0\0"
        # After k letters of the other word: edits to the first k - 1, k and k + 1 letters of this one.
        rows = [(2, 0, 1)] + [(1, 0, 1)] * len(query)
        known, j = len(query), i + 1
        while j < len(words):
            word = words[j]
            k = min(known, shared[j])
            less, same, more = rows[k]
            del rows[k + 1:]
            while k < len(word) and min(less, same, more) < 2:
                letter = word[k]
                less = min(same + 1, less + (k == 0 or letters[k - 1] != letter)) if k <= len(query) else 2
                same = min(same + (letters[k] != letter), more + 1, less + 1) if k < len(query) else 2
                more = min(more + (letters[k + 1] != letter), same + 1) if k + 1 < len(query) else 2
                k += 1
                rows.append((less, same, more))
            known = k
            if min(less, same, more) > 1:
                j += 1
                while shared[j] >= k:
                    j = later[j]
                continue
            if abs(len(query) - k) < 2 and (less, same, more)[len(query) - k + 1] == 1:
                yield i, j
            j += 1


def _by_halves(words: DataFrame) -> DataFrame:
    """Each word under its halves, cut for a longer word of its own length and of one more letter."""
    length, keys = F.char_length("word"), []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [F.struct(longer.alias("longer"), F.lit(True).alias("first"), F.left("word", half).alias("half")),
                 F.struct(longer.alias("longer"), F.lit(False).alias("first"),
                          F.right("word", longer - half).alias("half"))]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, both ways round (``word``, ``near``, ``near_n``)."""
    def compared(batches):
        for (longer, first, _), part in itertools.groupby(_rows(batches), key=lambda row: row[:3]):
            listed = [row[3:] for row in part]
            found: list[tuple] = []
            for i, j in one_edit_apart([word for word, _ in listed]):
                (a, n), (b, m) = listed[i], listed[j]
                # Each pair counts once: under its longer word, and under its first half if it shares both.
                if max(len(a), len(b)) == longer and (first or a[:longer // 2] != b[:longer // 2]):
                    found += [(a, b, m), (b, a, n)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), pa.string(), pa.int64()))],
                    ["word", "near", "near_n"])
    lists = _by_halves(words).repartition("longer", "first", "half").sortWithinPartitions("longer", "first", "half", "word")
    return lists.mapInArrow(compared, "word string, near string, near_n long")


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words with the usual form and the root that each is a variant of.

    The form is the most frequent word one edit away, the first in code-point order of equal ones, if it
    occurs ``DOMINANCE`` times as often.  The root is the end of the chain of forms, and the word itself
    without one.  Null texts have no words, and repeated rows count each time.
    """
    words = stored(frequent_words(docs), "frequent-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= DOMINANCE * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of the chain of forms, for words with a form.

    Each round doubles the steps taken.  Forms grow ``DOMINANCE`` times at each step, so chains are short.
    """
    roots = stored(forms.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_corpus_table(spark, root, "documents"))
