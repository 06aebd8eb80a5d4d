"""Similar hashes, repeated words and spelling variants against plain searches; all texts are made up."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from panelcast.llm import periodic_runs, similar_hashes, spelling

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, fingerprint int, runs string, word string, n int, key string, component int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "y", 2, "z", None) for i, t in rows], SCHEMA)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_similar_hash_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "ONE", "one two", "É é", "a b c d"]
    for _ in range(12):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.choice((5, 300, 900)))]
        texts.append(" ".join(words))
        for _ in range(12):  # copies that each differ from the last one by a word
            words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    texts.append("long " * 400_000)
    rows = [*enumerate(texts), (3, "one"), (None, "one"), (None, "of its own")]
    prints = [fingerprint(t) if len(t or "") < 10_000 else xxh64_intdigest(b"long long long", 42) for _, t in rows]
    group = {p: p for p in prints}
    for _ in group:
        before = dict(group)
        for a, b in itertools.combinations(group, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    least = defaultdict(list)
    for (i, _), p in zip(rows, prints):
        least[group[p]] += [] if i is None else [i]
    want = [(i, f"{p:016x}", min(least[group[p]], default=None)) for (i, _), p in zip(rows, prints)]
    got = [tuple(r) for r in similar_hashes.similar_hash_groups(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(set(group)) > len(set(group.values())) + 10  # some links join different fingerprints


def test_fingerprints_up_to_two_bits_apart_share_a_key():
    rng = random.Random(1)
    for bits in itertools.combinations(range(64), 2):
        a = rng.getrandbits(64)
        keys, owners = similar_hashes.segment_keys(np.array([a, a ^ 1 << bits[0], a ^ 1 << bits[0] ^ 1 << bits[1]], np.uint64))
        assert set(keys[owners == 0]) & set(keys[owners == 1])
        assert set(keys[owners == 0]) & set(keys[owners == 2])


def runs_of(words):
    """All runs, by comparing each word with the one a period later."""
    spans = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            i = start
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(6, 4 * period):
                spans.setdefault((start, i - start + period), period)
            start = i + 1
    return sorted((start, length, period) for (start, length), period in spans.items())


def test_word_runs_equal_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        n, kinds = rng.randrange(60), rng.choice((1, 2, 3, 4))
        words = [rng.randrange(kinds) for _ in range(n)]
        if rng.random() < 0.6 and n:
            start, period = rng.randrange(n), rng.randrange(1, 10)
            words = [words[i] if i < start else words[min(n - 1, start + (i - start) % period)] for i in range(n)]
        assert periodic_runs.word_runs(np.array(words, np.int64)) == runs_of(words)


def test_runs_collapse_to_their_first_period(spark):
    rows = [(1, "so " + "ha ha Ha " * 9 + "he said"), (2, None), (3, ""), (4, " a\tb "), (None, "x " * 300_000),
            (1, "no no no no no"), (5, "no\nno no  no no no"), (5, "no\nno no  no no no")]
    got = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["text"])
           for r in periodic_runs.collapse_runs(documents(spark, rows)).collect()]
    want = [(1, [(1, 27, 3)], "so ha ha Ha he said"), (2, [], ""), (3, [], ""), (4, [], "a b"),
            (None, [(0, 300_000, 1)], "x"), (1, [], "no no no no no"), (5, [(0, 6, 1)], "no"), (5, [(0, 6, 1)], "no")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_the_most_repeated_run_is_reported(spark):
    # Seven and a half repeats of two words, then eight of one, then eight of another.
    rows = [(1, "a b " * 7 + "a - " + "c " * 8 + "- " + "d " * 8), (2, "a b c")]
    got = {r["doc_id"]: r for r in periodic_runs.run_report(documents(spark, rows)).collect()}
    assert tuple(got[1])[1:6] == (3, 16, 8, 1, 8000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_apart_equals_all_pairs():
    rng = random.Random(1)
    for _ in range(1000):
        letters = "abc"[:rng.choice((2, 3))]
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(40))})
        want = [(i, j) for i, j in itertools.combinations(range(len(words)), 2) if near(words[i], words[j])]
        assert sorted(spelling.one_edit_apart(words)) == want


def test_variants_lead_to_their_roots(spark):
    counts = {"separate": 200, "seperate": 40, "seperat": 8, "sepperat": 5, "canción": 25, "cancion": 5, "lonely": 7,
              "rare_": 50, "almost": 4, "teahouse": 50, "teahouss": 10, "teahousd": 50}
    rows = [(i, f"{w.upper() if w == 'lonely' else w}. " * (n - 1) + "7") for i, (w, n) in enumerate(counts.items())]
    rows += [(100, w) for w in counts] + [(None, None), (1, "")]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(documents(spark, rows)).collect()}
    assert got == {
        "separate": (None, "separate", 200, 1, None), "seperate": ("separate", "separate", 40, 2, 200),
        "seperat": ("seperate", "separate", 8, 2, 40), "sepperat": (None, "sepperat", 5, 1, None),
        "canción": (None, "canción", 25, 1, None), "cancion": ("canción", "canción", 5, 1, 25),
        "lonely": (None, "lonely", 7, 0, None), "teahouse": (None, "teahouse", 50, 2, None),
        "teahousd": (None, "teahousd", 50, 2, None), "teahouss": ("teahousd", "teahousd", 10, 2, 50)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (similar_hashes.similar_hash_groups(docs), periodic_runs.run_report(docs), spelling.spelling_variants(docs)):
        assert result.count() == 0
