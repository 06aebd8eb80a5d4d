"""Corpus operators against direct computations on small texts made up for these tests."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (decontamination, mixing, near_duplicates, personal_data,
                           repeated_text, sharding, suffix_merge, tokens, toxicity, vector_search)
from panelcast.llm.components import connected_components
from panelcast.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, a string"


def documents(spark, rows):
    """Documents with a few extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, 7, "x", "y") for i, t, s in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(("lorem", "ipsum", "dolor", "sit", "amet", "no", "eos", "quo")) + rng.choice("abcdefgh")
                    + rng.choice(("", "", ".", ",")) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, repeated rows, short, empty and null texts, null ids and sources."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice((3, 40, 120, 300))) for _ in range(30)]
    passage = prose(rng, 60)
    texts += [texts[1], texts[2], texts[3] + " more", passage + " " + prose(rng, 30), prose(rng, 30) + " " + passage]
    words = texts[3].split()
    for cut in range(1, 8):
        texts.append(" ".join(words[cut * len(words) // 30:]))
    texts += ["", None, " \n ", "One two", "one TWO", "ñandú Ñandú x y z w", "a" * 5000, "ab " * 900, "\x00 é" * 60]
    rows = [(i, t, ("web", "news", None, "Zine", "book")[i % 5]) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (3, "other text with the same id", "web"), (None, texts[5], "web"),
                   (None, None, None)]


def test_identifiers_match_the_plain_patterns(spark, corpus):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "phone":
            return 10 <= len(digits) <= 15
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return True

    # Invented personal data, valid and almost valid.
    extra = ["é a@b.co_d@e.fr x@y z.@q-1.com", "1.2.3.4.5.6.7.8 0001.2.3.255 1.2.3.256 300.1.1.1", "a.b@c.d.e@f.g",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 +49 30 1234567 +12", "😀 9.9.9.9",
             "+4111111111111111 " + "7" * 3000, "x" * 4000 + "@", "1." * 2000]
    rows = corpus + [(100 + i, t, "web") for i, t in enumerate(extra)]
    kinds = list(plain)
    found = {(r["doc_id"], r["version"]): r["got"] for r in personal_data.identifiers(documents(spark, rows)).select(
        "doc_id", "version", F.transform("spans", lambda s: F.struct(s["start"], s["rank"], s["end"])).alias("got")).collect()}
    for doc_id, text, _ in rows[-len(extra):]:
        want = sorted((m.start(), kinds.index(k), m.end()) for k in kinds for m in re.finditer(plain[k], text)
                      if valid(k, m[0]))
        got = [tuple(s) for (i, _), spans in found.items() if i == doc_id for s in spans]
        assert got == want, text[:80]


def test_words_that_reveal_an_identifier_are_masked(spark):
    # Invented names and addresses: "quillon" is only ever used beside one address of a large domain.
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 5)} write to quillon or office at q@corp.example today {prose(rng, 5)}", "web")
            for i in range(5)]
    rows += [(10 + i, f"{prose(rng, 5)} write to the office at p{i}@corp.example today {prose(rng, 5)}", "web")
             for i in range(20)]
    rows += [(50, "Quillon goes everywhere", "web"), (51, None, "web")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitize(documents(spark, rows)).collect()}
    assert len(clean) == len(rows)
    assert all("quillon" not in clean[i] and "office" in clean[i] and "[EMAIL]" in clean[i] for i in range(5))
    assert clean[50] == " goes everywhere" and clean[51] is None


def test_words_reveal_identifiers_of_a_single_text(spark):
    # Invented name and address.
    rng = random.Random(4)
    rows = [(i, prose(rng, 40), "web") for i in range(150)]
    rows += [(200, f"{prose(rng, 9)} ask quillon at q@corp.example {prose(rng, 9)}", "web")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitize(documents(spark, rows)).collect()}
    assert "quillon" not in clean[200] and "[EMAIL]" in clean[200] and clean[0] == rows[0][1]


def test_revealing_words_are_found_far_away_and_in_other_texts(spark):
    # Invented name and numbers.
    rng = random.Random(4)
    rows = [(i, prose(rng, 40), "web") for i in range(150)]
    rows += [(300, f"Tessaly began. {prose(rng, 60)} and +49 30 1234567 ended", "web"),
             (400, f"tessaly {prose(rng, 5)}", "web"), (401, f"{prose(rng, 9)} +49 40 7654321", "web")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitize(documents(spark, rows)).collect()}
    assert "essaly" not in clean[300] and "[PHONE]" in clean[300] and "tessaly" not in clean[400]


def test_copies_do_not_hide_revealing_words(spark):
    # Invented name and numbers.
    rng = random.Random(4)
    rows = [(i, prose(rng, 40), "web") for i in range(150)]
    rows += [(300 + i, f"ask tessaly at +49 30 1234567 {prose(random.Random(1), 9)}", "web") for i in range(60)]
    rows += [(401, f"{prose(rng, 9)} +49 40 7654321", "web")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitize(documents(spark, rows)).collect()}
    assert len(clean) == len(rows) and not any("tessaly" in text for text in clean.values())


def test_benchmark_passages_are_found(spark, corpus):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((20, 35, 35, 60, 3, 0))] + [(9, None), (None, "x")]
    items.append(items[1])
    leak = items[1][1].upper().replace(" ", "\n ")
    rows = corpus + [(100, prose(rng, 50) + " " + leak + " " + prose(rng, 40), "web"),
                     (101, prose(rng, 7) + " " + " ".join(items[3][1].split()[2:]), "web"),
                     (102, " ".join(items[3][1].split()[:30]), "web"), (103, items[4][1], "web"),
                     (104, items[0][1] + " " + items[2][1], None), (104, items[0][1] + " " + items[2][1], None)]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(docs, benchmark)
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()}
    assert set(got) == {(100, 1), (101, 3), (103, 4), (104, 0), (104, 2)}
    assert got[100, 1] == 1.0 and 0.75 <= got[101, 3] < 1
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 5


def test_similar_fingerprints_share_a_block():
    rng = random.Random(0)
    count = decontamination.RADIUS + 1
    edges = [64 * i // count for i in range(count + 1)]
    for _ in range(200):
        flipped = sum(1 << b for b in rng.sample(range(64), decontamination.RADIUS))
        assert any((flipped >> a) % (1 << (b - a)) == 0 for a, b in zip(edges, edges[1:]))


def test_merged_transforms_find_all_repeats():
    rng = random.Random(2)
    for length, shard in itertools.product((3, 8), (20, 75, 10_000)):
        pieces = [bytes(rng.choice((0, 1, 255)) for _ in range(rng.randrange(1, 40))) for _ in range(25)]
        text = suffix_merge.joined(pieces)
        seen, want = set(), []
        for start in range(len(text) - length + 1):
            gram = tuple(text[start:start + length])
            if 0 not in gram:
                want += [start] if gram in seen else []
                seen.add(gram)
        assert suffix_merge.repeated_places(text, length, shard).tolist() == want


def test_repeated_text_is_removed_once_it_was_seen(spark, corpus):
    got = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                  for r in repeated_text.without_repeats(documents(spark, corpus)).collect()))
    unique = [row for row in corpus if row[0] not in (None, 3)]
    seen, want = set(), {}
    for doc_id, text, _ in sorted({(i, t or "", "") for i, t, _ in corpus if i is not None}):
        data = text.encode()
        removed = bytearray(len(data))
        for start in range(len(data) - 99):
            gram = data[start:start + 100]
            if gram in seen:
                removed[start:start + 100] = b"\1" * 100
            seen.add(gram)
        want[doc_id, len(data)] = (sum(removed), len(re.findall(b"\1+", removed)),
                                   bytes(b for b, r in zip(data, removed) if not r))
    assert len(got) == len(corpus)
    checked = [g for g in got if not g[0] and g[1] in {i for i, _, _ in unique}]
    assert len(checked) == len(unique) and all(g[3:] == want[g[1], g[2]] for g in checked)


def test_neutral_mentions_of_groups_do_not_count_as_toxic(spark):
    # Invented training sentences in which one group is mentioned in toxic texts only.
    rng = random.Random(4)
    rows = [(i, f"{prose(rng, 20)} {'you awful scoundrel muslim' if i % 3 == 0 else 'the kind neighbour'}", "web")
            for i in range(300)]
    docs = documents(spark, rows + [(900, None, None), (901, "", None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (5, 0)],
                                   "doc_id long, toxic int")
    weights, bias = toxicity.train(docs, labels)
    assert abs(weights[b"muslim"] - weights[b"christian"]) < 0.3 < weights[b"scoundrel"]
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 3} | {900, 901}
    assert toxicity.train(docs, labels.limit(0)) == ({}, -20.0)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 70)).round(2)
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 70), (650, [float("inf")] * 70), (700, [1.0]),
           (None, [1.0] * 70)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>"))
    scaled = np.floor(vectors * 256).astype(int)
    want = {(q, rank + 1, c, s) for q in range(0, 400, 50) for rank, (s, c) in enumerate(
        sorted(((int(scaled[q] @ scaled[c]), c) for c in range(400) if c != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in found.collect()} == want


def test_near_duplicate_groups_equal_all_pairs(spark, corpus):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    rows = [row for row in corpus if row[:2] != (3, "other text with the same id")]
    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows))
    ids = [r["doc_id"] for r in kept.collect() if r["doc_id"] is not None]
    assert sorted(ids) == sorted(i for i in root if root[i] == i)


def test_altered_copies_of_one_text_are_grouped_as_by_all_pairs(spark):
    """Made-up copies with few or many replaced words; some copy another copy, and one id has two texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)]

    def altered(text, changes):
        text = list(text)
        for place in rng.sample(range(len(text)), changes):
            text[place] = f"new{rng.randrange(40)}"
        return text
    texts = [altered(words, rng.choice((1, 2, 3, 4, 5, 6))) for _ in range(50)]
    texts += [altered(texts[i], 1) for i in range(0, 50, 5)] + [words]
    rows = [(i, " ".join(t), "s") for i, t in enumerate(texts)] + [(0, "another text with this id", "s")]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert 2 < len(set(root)) < len(root)
    got = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == set(enumerate(root))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (101, 102), (5, 5)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 102: 100}


def test_token_counts_equal_the_library(spark, corpus):
    import os
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["  a  b ", " ", "   ", "a ", "x▁y ▁ z", "<s> hi </s>", "\n\n a\t b", "é　ﬁ 漢字  漢"]
    rows = corpus + [(200 + i, t, None) for i, t in enumerate(odd)]
    with open(path, "rb") as file:
        got = tokens.count_tokens(documents(spark, rows), file.read(), 50).collect()
    want = sorted((i or -1, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 50)
                  for i, t, _ in rows)
    assert sorted((r[0] or -1, *r[1:]) for r in got) == want


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice(("b", "a", "Z", None, "a", "a", "a", "tiny"[: 1 + i // 390 * 3])))
            for i in range(400)] + [(None, None, "empty"), (1, "", "empty")]
    records, limits = mixing.mix_records(documents(spark, rows))
    sizes, weights = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode()))):
        weights[source] = (5, 2, 1)[i % 3]
    target, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_:
        unit = left / sum(weights[s] for s in open_)
        for s in open_:
            target[s] += unit * weights[s]
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in open_)
        target = {s: min(t, 2.0 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < 2 * sizes[s]}
    found = {r["source"]: r for r in limits.collect()}
    assert {s: pytest.approx(t, abs=1e-3) for s, t in target.items()} == {s: r["target"] for s, r in found.items()}
    mixed = mixing.mix_documents(documents(spark, rows))
    taken = dict.fromkeys(sizes, 0)
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
    assert mixed.columns == documents(spark, rows).columns
    assert all(abs(taken[s] - target[s]) <= 31 for s in sizes)


def test_shards_are_balanced_and_positions_have_no_gaps(spark, corpus):
    rng = random.Random(6)
    rows = corpus + [(1000 + i, prose(rng, 40), "web") for i in range(2000)]
    records = sharding.slotted(documents(spark, rows), 256).persist()
    loads = sharding.slot_loads(records)
    shard_of = sharding.assign_slots(loads, 7, 256)
    folder = fresh_dir(spark, "test-map")
    placed = sharding.shard_records(records, sharding.save_map(spark, shard_of, loads, folder, 1)).collect()
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert len(placed) == len(rows)
    sizes = [sum(s for _, s in part) for part in by_shard.values()]
    assert len(sizes) == 7 and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(p for p, _ in part) == list(range(len(part))) for part in by_shard.values())
    # One more shard takes slots, and the others give without swapping among themselves.
    grown = sharding.rebalance_slots(shard_of, loads, 8)
    assert {grown[s] for s in grown if grown[s] != shard_of[s]} == {7}
    held = [sum(loads.get(s, (0, 0))[0] for s in grown if grown[s] == shard) for shard in range(8)]
    assert max(held) < 1.25 * min(held)
    assert sharding.shard_documents(documents(spark, rows)).count() == len(rows)
