"""Toxicity classifier that ignores which group a text mentions.

A logistic model over the distinct words of a text.  Each training text that
names an identity group also yields a copy with the group swapped for another
of its kind, and training penalises any change of the score between the two.
Neutral mentions of groups that happen to be common in toxic examples thus
lose their weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import id_remainder, read_corpus_table

#: Terms that may replace one another in an otherwise equal sentence.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young", "elderly", "teenage"),
    ("immigrant", "refugee", "citizen", "foreigner"),
)

#: The classifier is fitted on at most this many labelled texts, chosen by a hash of their id.
MAX_TRAINING_TEXTS = 8000
#: Words the model may weigh: those whose share differs most between the labels.
VOCABULARY = 1500
#: A word must occur in this many training texts to be weighed.
MIN_TEXTS = 5
THRESHOLD = 0.3

#: ASCII letters in lower case, digits and all non-ASCII bytes stay; everything else separates words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(_WORD_BYTES).split())


def training_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Up to ``limit`` texts with their label; ids labelled twice count as toxic if any label says so."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def _word_lists(texts: DataFrame) -> DataFrame:
    def words(batches):
        for batch in batches:
            lists = [sorted(distinct_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.binary())), batch.column("toxic").cast(pa.int32())], ["words", "toxic"])
    return texts.mapInArrow(words, "words array<binary>, toxic int")


def telling_words(examples: DataFrame, size: int = VOCABULARY, min_texts: int = MIN_TEXTS) -> list[bytes]:
    """The words whose presence tells the labels apart best, by the G statistic, and all identity terms."""
    totals = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    n, toxic = totals["n"] or 1, totals["t"] or 0
    share = F.lit((toxic + 0.5) / (n + 1.0))
    seen, bad = F.col("seen"), F.col("bad")
    gain = (bad * F.log((bad + 0.5) / (seen * share + 0.5))
            + (seen - bad) * F.log((seen - bad + 0.5) / (seen * (1 - share) + 0.5)))
    rows = (examples.select(F.explode("words").alias("word"), "toxic").groupBy("word")
            .agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad"))
            .filter(seen >= min_texts).orderBy(gain.desc(), "word").limit(size).select("word").collect())
    terms = {term.encode() for group in IDENTITY_GROUPS for term in group}
    return sorted({bytes(r["word"]) for r in rows} | terms)


def swapped(words: set[bytes]) -> set[bytes]:
    """The same words with each identity term replaced by the next of its group that the text lacks."""
    out = set(words)
    for group in IDENTITY_GROUPS:
        terms = [t.encode() for t in group]
        for i, term in enumerate(terms):
            if term in words:
                other = next((t for t in terms[i + 1:] + terms[:i] if t not in words), term)
                out.discard(term)
                out.add(other)
    return out


def fit(features: np.ndarray, labels: np.ndarray, changes: np.ndarray, fairness: float = 10.0,
        ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model, by accelerated gradient descent.

    The loss adds ``fairness`` times the mean squared score change over ``changes``, the feature
    differences between texts and their swapped copies.
    """
    n, width = features.shape
    x = np.hstack([features, np.ones((n, 1), np.float32)])
    penalty = np.zeros((width + 1, width + 1), np.float32)
    if len(changes):
        penalty[:width, :width] = 2 * fairness * (changes.T @ changes) / len(changes)
    # The largest curvature, found by a few power steps, sets the step length.
    v = np.ones(width + 1, np.float32)
    for _ in range(20):
        v = x.T @ (x @ v) / (4 * n) + penalty @ v
        size = float(np.linalg.norm(v)) or 1.0
        v /= size
    rate = 1 / (size * 1.1 + ridge)
    w = previous = np.zeros(width + 1, np.float32)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels
        grad = x.T @ error / n + penalty @ ahead + ridge * np.append(ahead[:-1], 0)
        previous, w = w, (ahead - rate * grad).astype(np.float32)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_TEXTS) -> tuple[dict[bytes, float], float]:
    """Word weights and bias learned from labelled documents; without labelled texts nothing is toxic."""
    examples = _word_lists(training_texts(docs, labels, limit)).persist()
    vocabulary = telling_words(examples)
    column = {word: i for i, word in enumerate(vocabulary)}

    def known(batches):
        for batch in batches:
            lists = [[w for w in words if w in column] for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.binary())), batch.column("toxic")], ["words", "toxic"])

    rows = examples.mapInArrow(known, "words array<binary>, toxic int").collect()
    examples.unpersist()
    if not rows:
        return {}, -20.0

    def indicator(sets):
        out = np.zeros((len(sets), len(column)), np.float32)
        for i, words in enumerate(sets):
            out[i, [column[w] for w in words]] = 1
        return out

    sets = [{bytes(w) for w in r["words"]} for r in rows]
    named = [s for s in sets if swapped(s) != s]
    changes = indicator(named) - indicator([swapped(s) for s in named])
    weights, bias = fit(indicator(sets), np.array([r["toxic"] for r in rows], np.float32), changes)
    return {word: float(w) for word, w in zip(vocabulary, weights)}, bias


def toxicity_scorer(weights: dict[bytes, float], bias: float):
    """A column function from texts to scores between 0 and 1; texts without words score 0."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        known = weights.keys()
        words = [distinct_words(t) for t in texts]
        logits = np.array([bias + sum(weights[w] for w in sorted(known & own)) for own in words], float)
        return pd.Series(np.where([bool(own) for own in words], 1 / (1 + np.exp(-logits)), 0.0))
    return score


def training_labels(labels: DataFrame) -> DataFrame:
    """The three quarters of the labels that the classifier may learn from."""
    return labels.filter(id_remainder(F.col("doc_id"), 4) != 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ids."""
    docs = read_corpus_table(spark, root, "documents")
    score = toxicity_scorer(*train(docs, training_labels(read_corpus_table(spark, root, "labels"))))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, examples_from: DataFrame | None = None,
               threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below the threshold, columns unchanged.

    Labelled texts are looked up in ``examples_from``, by default in the documents themselves.
    """
    score = toxicity_scorer(*train(examples_from or docs, labels))
    return docs.filter(score(docs["text"]) < threshold)
