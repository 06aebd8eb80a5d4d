"""Tables, stored intermediates and word rules shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import fresh_dir

#: A word is a run of anything but space, tab and the line-break characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the shared storage and read it back.

    Cuts lineage and survives lost executors; later joins also see its true size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus
