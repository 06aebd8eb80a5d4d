"""Structured Streaming upsert of the sell-in feed into the keyed current-fact table.

The feed arrives as Parquet delivery files.  The valid rows of each micro-batch are
merged into the stored fact table (:mod:`panelcast.sources.fact_store`), and the rejected
ones are written beside it, tagged by batch id:

    <table>/facts/                                      the current facts
    <table>/quarantine/batch=<id>/attempt=<uuid>/      (Parquet, _SUCCESS last)

Exactly-once across stops and restarts: the source offsets are in the
streaming checkpoint, so a restarted query replays only batches that never
committed, with the same files.  Merging a replayed batch again changes no fact, since the
latest delivery of a key wins.  Its quarantined rows are skipped if they are complete; an
attempt that died half-way is never read, because readers take, per batch, the first attempt
that has a ``_SUCCESS`` marker.  Late deliveries months after their periodo
still replace or add rows of old months and nothing is dropped for lateness.
No watermark is used: the state is the table itself, not the stream's state
store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import fact_store
from panelcast.sources import facts as facts_src
from panelcast.sources.tables import SELL_IN_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of ``<folder>/batch=*/attempt=*`` with a success marker, one per batch."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    chosen = []
    for b in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        if not b.isDirectory() or not b.getPath().getName().startswith("batch="):
            continue
        attempts = sorted((a.getPath().toString() for a in fs.listStatus(b.getPath()) if a.isDirectory()))
        for a in attempts:
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(a + "/_SUCCESS")):
                chosen.append(a)
                break
    return chosen


def _batch_done(spark: SparkSession, folder: str, batch_id: int) -> bool:
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    b = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch_id:012d}")
    if not fs.exists(b):
        return False
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath().toString() + "/_SUCCESS"))
               for a in fs.listStatus(b) if a.isDirectory())


def upsert_batch(table_dir: str):
    """The ``foreachBatch`` function that merges one micro-batch and writes its quarantine."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        quarantine = f"{table_dir}/quarantine"
        valid, bad = facts_src.validate_sell_in(batch)
        if not _batch_done(spark, quarantine, batch_id):
            bad.write.mode("errorifexists").parquet(
                f"{quarantine}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
        fact_store.upsert(spark, f"{table_dir}/facts", valid)
    return run


def start_fact_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming upsert from delivery files under ``source``; returns the query."""
    reader = spark.readStream.schema(SELL_IN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = _fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # A single delivery file: stream it by a glob under its folder.
        parent = path.getParent().toString()
        reader = reader.option("basePath", parent)
        source = f"{parent}/{path.getName()}*"
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(upsert_batch(table_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current fact table that the stream maintains."""
    return fact_store.current_facts(spark, f"{table_dir}/facts")


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    paths = _complete_attempts(spark, f"{table_dir}/quarantine")
    return spark.read.parquet(*paths) if paths else None
