"""From raw documents to balanced training shards.

Toxic documents go first, then near duplicates and documents that hold
benchmark items.  What is left is mixed to the target weights of its sources
and put into shards.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.common import read_corpus_table, stored
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.mixing import mix_documents
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.sharding import shard_documents
from panelcast.llm.toxicity import drop_toxic, training_labels


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_toxic(docs, training_labels(read_corpus_table(spark, root, "labels")),
                      examples_from=read_corpus_table(spark, root, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix_documents(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
