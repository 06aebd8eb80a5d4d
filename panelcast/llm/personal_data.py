"""Personal data in texts, and the words around it that would still give it away.

Identifiers (mail addresses, IP addresses, card and phone numbers) are found by
pattern.  Each of them has a general form, such as the domain of an address.
A word reveals the identifier if the identifier is likelier given the word than
given its general form, in other words if their pointwise mutual information
exceeds the information in that form, and if chance does not explain that they
meet.  Such words are masked wherever they occur, or removed when most texts
that use them also hold the identifier.  Copies of a text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored
from panelcast.operators.panel import fits_broadcast

KINDS = ("email", "ip", "card", "phone", "term")

#: Possessive repeats and the look-behinds keep the scan linear in texts without blanks; matches are unchanged.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The general form of an identifier: what may stay known about it.
GENERAL_FORMS = {"email": r"@.*", "ip": r"^[0-9]+\.[0-9]+", "card": r"^[0-9]", "phone": r"^\+[0-9]+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Chance may explain a meeting if it lets this many identifiers of the kind meet the word as often.
CHANCE = 0.05
#: Words are removed, not masked, if at least this share of the texts that use them hold the identifier.
REMOVAL_SHARE = 0.5
_BLOCK = 256
#: What may stand around a word; parts of addresses and numbers are no words.
_OPENS, _CLOSES = r"(?<![^\s\p{Ps}\p{Pi}\"'])", r"(?=[\p{P}]{0,3}(?:\s|$))"
TERM = _OPENS + r"\p{L}{3,}+" + _CLOSES


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    def part(digit, i):
        d = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    parts = F.transform(F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0)), part)
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _running_sums(values: Column, start: Column) -> Column:
    """Sums of an array up to each place, ``start`` first; it copies the sums at each step, so for short arrays only."""
    return F.aggregate(values, F.array(start), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))


def _ends(lengths: Column) -> Column:
    """0 and the running sums of an array, in blocks, so that time hardly grows faster than the array."""
    # An array of one row hands a value to a lambda function, so that it is computed once.
    blocks = F.flatten(F.transform(F.array(lengths), lambda given: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(given) / _BLOCK).cast("int")),
        lambda b: F.slice(given, b * _BLOCK + 1, F.lit(_BLOCK)))))

    def summed(row: Column) -> Column:
        totals = F.transform(row, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.transform(F.array(_running_sums(totals, F.lit(0))), lambda starts: F.flatten(F.transform(
            row, lambda block, b: F.slice(_running_sums(block, F.get(starts, b)), F.lit(2), F.lit(_BLOCK))))))
    return F.concat(F.array(F.lit(0)), F.flatten(F.transform(F.array(blocks), summed)))


def _located(matches: Column, gaps: Column, shape) -> Column:
    """Apply ``shape(match, i, start, end)`` to each match, from the texts between the matches."""
    lengths = F.flatten(F.transform(F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match")),
                                    lambda pair: F.array(F.length(pair["gap"]), F.length(pair["match"]))))
    return F.flatten(F.transform(F.array(_ends(lengths)), lambda at: F.transform(
        matches, lambda m, i: shape(m, i, F.get(at, 2 * i + 1), F.get(at, 2 * i + 2)))))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def identifiers(docs: DataFrame) -> DataFrame:
    """Spans of all identifiers of each text, by start and kind, and the distinct words of texts that hold any.

    Null texts are empty.  Positions count characters from 0, ends excluded.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = list(PATTERNS)
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *[F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)).alias(k) for k in kinds])
    between = found.select("doc_id", "text", F.xxhash64("text").alias("version"), *kinds, *[
        F.when(F.size(k) > 0, F.split("text", PATTERNS[k], -1)).alias(f"{k}_gaps") for k in kinds])

    def spans(rank: int, kind: str) -> Column:
        gaps = F.col(f"{kind}_gaps")
        shaped = _located(F.col(kind), gaps, lambda m, i, start, end: F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m.alias("value")))
        return F.when(F.size(kind) > 0, F.filter(shaped, lambda s: _valid(kind, s["value"])))

    nothing = F.filter(F.array(F.struct(
        F.lit(0).alias("start"), F.lit(0).alias("rank"), F.lit(0).alias("end"), F.lit("").alias("value"))),
        lambda s: s["start"] > 0)
    return between.select("doc_id", "version", "text", F.sort_array(F.concat(*[
        F.coalesce(spans(i, k), nothing) for i, k in enumerate(kinds)])).alias("spans")).select(
        "doc_id", "version", "spans", F.when(F.size("spans") > 0, _words(F.lower("text"))).alias("words"))


def revealing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that reveal any identifier, and whether they are removed.

    All counts are of distinct texts.  A general form is taken to fit one text more than were found, as a form
    met once need not be unique.  Few texts hold a rare identifier, so what chance can do is judged for all
    identifiers of its kind together.
    """
    copies = stored(found.groupBy("version").agg(F.count("*").alias("copies")).filter("copies > 1"), "text-copies")
    n_texts = found.select("version").distinct().count()
    # Each copy counts as its share of the text, so that texts need not be gathered to drop copies.
    vocabulary = (docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
                              _words(F.lower("text")).alias("words"))
                  .join(copies, "version", "left")
                  .select(F.explode("words").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
                  .groupBy("term").agg(F.round(F.sum("share")).alias("texts")))
    general = F.coalesce(*[F.when(F.col("s.rank") == i, F.regexp_extract("s.value", GENERAL_FORMS[k], 0))
                           for i, k in enumerate(PATTERNS)])
    held = stored(found.filter(F.size("spans") > 0).dropDuplicates(["version"])
                  .select("version", "words", F.explode("spans").alias("s"))
                  .select("version", "words", "s.rank", F.lower("s.value").alias("identifier"),
                          F.lower(general).alias("general"))
                  .dropDuplicates(["version", "rank", "identifier"]), "identifier-texts")
    key = ["rank", "identifier", "general"]
    alone = held.groupBy(*key).agg(F.count("*").alias("held"))
    forms = held.groupBy("rank", "general").agg(F.countDistinct("version").alias("form"))
    kinds = alone.groupBy("rank").agg(F.count("*").alias("kind"))
    together = held.select(*key, F.explode("words").alias("term")).groupBy(*key, "term").agg(
        F.count("*").alias("together"))
    given_word, share = F.col("together") / F.col("texts"), F.col("together") / F.col("held")
    usual = F.col("texts") / n_texts
    # Bound on the logarithm of the probability that so many of the identifier's texts use the word by chance.
    surprise = F.col("held") * (share * F.log(share / usual) + F.when(
        share < 1, (1 - share) * (F.log(1 - share) - F.log(1 - usual))).otherwise(0))
    return (together.join(alone.join(forms, ["rank", "general"]).join(F.broadcast(kinds), "rank"), key)
            .join(vocabulary, "term")
            .filter((given_word > F.col("held") / (F.col("form") + 1)) & (share > usual)
                    & (surprise > F.log(F.col("kind") / CHANCE)))
            .groupBy("term").agg(F.max(given_word >= REMOVAL_SHARE).alias("removed")))


def _revealing_places(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """Every place of the revealing words in each text (``terms``), by ``of`` and ``of_version``."""
    texts = docs.select(F.col("doc_id").alias("of"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "of_version", F.xxhash64("text"))
    used = stored(texts.select("of", "of_version", F.explode(_words(F.col("text"))).alias("form"))
                  .withColumn("term", F.lower("form"))
                  .join(F.broadcast(revealing) if fits_broadcast(revealing) else revealing, "term").groupBy("of", "of_version")
                  .agg(F.collect_set(F.struct("form", "removed")).alias("forms")), "used-words")
    # Texts without such words are dropped first, so that they are never shuffled.
    texts = texts.join(used.select("of_version").distinct(), "of_version", "left_semi")
    forms = F.transform("forms", lambda f: f["form"])
    removed = F.transform(F.filter("forms", lambda f: f["removed"]), lambda f: f["form"])
    pattern = F.concat(F.lit(_OPENS + "(?:"), F.array_join(forms, "|"), F.lit(")" + _CLOSES))
    rows = (texts.alias("t").join(
        used.alias("u"), F.col("t.of").eqNullSafe(F.col("u.of")) & (F.col("t.of_version") == F.col("u.of_version")))
        .select("t.of", "t.of_version", "text", removed.alias("removed"), pattern.alias("pattern")))
    matches = rows.select("of", "of_version", "removed", F.regexp_extract_all("text", "pattern", F.lit(0)).alias("m"),
                          F.split("text", F.col("pattern"), -1).alias("gaps"))
    return matches.select("of", "of_version", _located(F.col("m"), F.col("gaps"), lambda m, i, start, end: F.struct(
        start.alias("start"), F.lit(len(PATTERNS)).alias("rank"), end.alias("end"),
        F.array_contains("removed", m).alias("removed"))).alias("terms")).dropDuplicates(["of", "of_version"])


def disclosing_spans(docs: DataFrame) -> DataFrame:
    """Identifiers (``spans``) and revealing words (``terms``) of each document.

    Rows that repeat id and text get equal spans.
    """
    found = stored(identifiers(docs), "identifiers")
    terms = _revealing_places(docs, stored(revealing_words(docs, found), "revealing-words"))
    return (found.join(terms, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")),
                       "left").select("doc_id", "version", "spans", "terms"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                 s["end"].alias("end")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers and revealing words of every document, as counts and span lists."""
    found = disclosing_spans(read_corpus_table(spark, root, "documents"))
    every = F.when(F.col("terms").isNull(), _places(F.col("spans"))).otherwise(
        F.sort_array(F.concat(_places(F.col("spans")), _places(F.col("terms")))))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(every).alias("spans"))


def sanitize(docs: DataFrame) -> DataFrame:
    """The documents with identifiers replaced by their kind and revealing words masked or removed.

    A masked word keeps its length only.  Of overlapping spans the first one counts.
    """
    found = disclosing_spans(docs).dropDuplicates(["doc_id", "version"])
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in PATTERNS])
    hidden = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.get(labels, s["rank"]).alias("new")))
    words = F.transform("terms", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["removed"], "").otherwise(F.repeat(F.lit("x"), s["end"] - s["start"])).alias("new")))
    edits = found.select(F.col("doc_id").alias("__of"), F.col("version").alias("__version"),
                         F.sort_array(F.concat(hidden, F.coalesce(words, F.slice(hidden, 1, 0)))).alias("__edits"))
    text = F.coalesce(docs["text"], F.lit(""))

    def apply(done, edit):
        kept = F.substring(text, done["at"] + 1, edit["start"] - done["at"])
        return F.when(edit["start"] < done["at"], done).otherwise(F.struct(
            edit["end"].alias("at"), F.concat(done["text"], kept, edit["new"]).alias("text")))
    edited = F.aggregate("__edits", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), apply,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    rows = docs.join(edits, docs["doc_id"].eqNullSafe(F.col("__of")) & (F.xxhash64(text) == F.col("__version")))
    return rows.select(*[F.when(docs["text"].isNotNull(), edited).alias("text") if c == "text" else docs[c]
                         for c in docs.columns])
