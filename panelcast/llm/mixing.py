"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed 60-bit hash.  A source takes all documents whose
hash lies below its threshold.  Word sums per source and hash bucket show in
which bucket the budget ends.  Only that bucket is split further, so nothing
is sorted.  A larger budget only raises the threshold: a smaller mix is always
part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, stored, word_count

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: How often one document may appear in the mix.
MAX_REPEATS = 2
#: The hash is read in four digits of 15 bits.
DIGIT_BITS, DIGITS = 15, 4


def hash_key(docs: DataFrame):
    """The hash that orders documents inside a source: id and text, so that repeated ids spread."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - DIGIT_BITS * DIGITS)


def source_targets(records: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: proportional to its weight, at most ``max_repeats`` times its size.

    With sources ordered by the level at which they reach their cap, ``level`` is what one unit of weight
    would get if all earlier sources were capped.  Its maximum is the level at which the budget is spent.
    """
    totals = records.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights) + 1)
    cap = F.col("source_size") * max_repeats
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    return (totals.withColumn("weight", weight)
            .withColumn("level", (budget - spent) / open_weight)
            .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), cap.cast("double")))
            .select("source", "source_size", "weight", "target"))


def _digit(level: int):
    shift = DIGIT_BITS * (DIGITS - 1 - level)
    return F.shiftright("key", shift).bitwiseAND((1 << DIGIT_BITS) - 1)


def source_thresholds(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how often all its documents are taken, and below which hash once more.

    Each round sums words by the next hash digit inside the boundary bucket alone.  After the last digit
    the boundary holds one document, which is taken if that brings the source nearer to its target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(targets.withColumn("rounds", whole.cast("long"))
                   .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
                   .withColumn("below", F.lit(0).cast("long")), "mix-targets")
    inside, boundary = records, state.select("source", "left", "below")
    for level in range(DIGITS):
        sums = inside.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        start = boundary.select(F.col("source").alias("of"), "left", "below")
        upto = Window.partitionBy("source").orderBy("digit")
        found = (sums.join(start, F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("before", F.sum("words").over(upto) - F.col("words"))
                 .filter((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left"))))
        boundary = stored(found.select(
            "source", (F.col("left") - F.col("before")).alias("left"), "words",
            (F.col("below") + F.shiftleft(F.col("digit").cast("long"), DIGIT_BITS * (DIGITS - 1 - level)))
            .alias("below")), "mix-boundary")
        low = boundary.select(F.col("source").alias("of"), F.col("below").alias("low"))
        width = 1 << (DIGIT_BITS * (DIGITS - 1 - level))
        inside = (inside.join(low, F.col("source").eqNullSafe(F.col("of")) & (F.col("key") >= F.col("low"))
                              & (F.col("key") < F.col("low") + width))
                  .select(*records.columns))
    last = boundary.select(F.col("source").alias("of"), (
        F.col("below") + F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0)).alias("threshold"))
    return (state.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "rounds",
                    F.coalesce("threshold", F.lit(0)).cast("long").alias("threshold")))


def mix_records(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Sized records of the documents, and the threshold table of their sources.

    Null texts have size 0, null sources form one source that sorts last, and rows that repeat in
    every column are taken or left together.
    """
    records = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                 hash_key(docs).alias("key")), "mix-sizes")
    limits = stored(source_thresholds(records, source_targets(records, weights, share, max_repeats)), "mix-limits")
    return records, limits


def copies():
    """How often a document is taken, from its ``key`` and the limits of its source."""
    return F.col("rounds") + F.when(F.col("key") < F.col("threshold"), 1).otherwise(0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    records, limits = mix_records(read_corpus_table(spark, root, "documents"))
    limits = limits.withColumnRenamed("source", "of")
    return (records.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source"))


def mix_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, columns unchanged."""
    _, limits = mix_records(docs, weights, share, max_repeats)
    limits = limits.select(F.col("source").alias("__of"), "rounds", "threshold")
    columns = [docs[c] for c in docs.columns]
    times = (limits["rounds"] + F.when(hash_key(docs) < limits["threshold"], 1).otherwise(0)).cast("int")
    taken = docs.join(limits, docs["source"].eqNullSafe(limits["__of"])).select(
        F.struct(*columns).alias("__row"), times.alias("__times"))
    return (taken.filter("__times > 0").select("__row", F.explode(F.sequence(F.lit(1), F.col("__times"))).alias("__n"))
            .select("__row.*"))
