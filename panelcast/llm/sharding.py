"""Balanced shards through fixed virtual slots.

Records hash into a fixed number of slots.  A versioned map says which shard
holds each slot.  The map is built from the bytes of each slot, and later
versions edit it, so growth moves whole slots and leaves the other records
where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import read_corpus_table, stored
from panelcast.session import fresh_dir

SLOTS = 4096
SHARDS = 40
#: Bytes a record takes besides its text.
RECORD_OVERHEAD = 16

MAP_SCHEMA = T.StructType([
    T.StructField("virtual_slot", T.IntegerType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("first_position", T.LongType()),
])


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Id, size, text checksum and virtual slot of every record.

    Null texts are empty, and null ids hash by their text alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    checksum = F.crc32(text)
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        checksum.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", checksum), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use; at most one entry per slot reaches the driver."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    return {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in rows}


def assign_slots(loads: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """First version of a map: the heaviest remaining slot goes to the lightest shard."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, (0, 0))[0], s)):
        held, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (held + loads.get(slot, (0, 0))[0], shard))
    return shard_of


def rebalance_slots(shard_of: dict[int, int], loads: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """Next version of a map for ``shards`` shards: slots move only from shards above the mean to those below.

    A new shard is empty and so only receives.
    """
    edited = dict(shard_of)
    held = {shard: 0 for shard in range(shards)}
    for slot, shard in edited.items():
        held[shard] += loads.get(slot, (0, 0))[0]
    by_size = sorted(edited, key=lambda s: (-loads.get(s, (0, 0))[0], s))
    mean = sum(held.values()) / shards
    takers = [shard for shard in held if held[shard] < mean]
    for slot in by_size:
        size, giver = loads.get(slot, (0, 0))[0], edited[slot]
        taker = min(takers, key=lambda s: (held[s], s), default=giver)
        if size and giver not in takers and held[giver] - size >= mean * 0.99 and held[taker] + size < held[giver]:
            edited[slot] = taker
            held[giver] -= size
            held[taker] += size
    return edited


def save_map(spark: SparkSession, shard_of: dict[int, int], loads: dict[int, tuple[int, int]],
             folder: str, version: int) -> DataFrame:
    """Store one version of the map, with the position at which each slot starts in its shard."""
    filled: dict[int, int] = {}
    rows = []
    for slot in sorted(shard_of):
        shard = shard_of[slot]
        rows.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + loads.get(slot, (0, 0))[1]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its position there, counted from 0 without gaps.

    Positions are ranks inside one slot plus the slot's start, so no task sorts a whole shard.
    """
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    # The map has one row per slot and so never grows with the data.
    return (records.withColumn("inside", inside).join(F.broadcast(slot_map), "virtual_slot")
            .withColumn("slot", F.col("first_position") + F.col("inside")).drop("inside", "first_position"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 40 shards of nearly equal bytes."""
    records = stored(slotted(read_corpus_table(spark, root, "documents")), "slotted")
    loads = slot_loads(records)
    slot_map = save_map(spark, assign_slots(loads, SHARDS), loads, fresh_dir(spark, "slot-map"), 1)
    return shard_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents themselves with a ``shard`` column (an input column of that name is replaced)."""
    spark = docs.sparkSession
    loads = slot_loads(slotted(docs))
    slot_map = save_map(spark, assign_slots(loads, shards), loads, fresh_dir(spark, "slot-map"), 1)
    slot = F.pmod(F.xxhash64("doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")))), F.lit(SLOTS)).cast("int")
    placed = slot_map.select(F.col("virtual_slot").alias("__slot"), F.col("shard").alias("__shard"))
    return (docs.withColumn("__key", slot).join(F.broadcast(placed), F.col("__key") == F.col("__slot"))
            .withColumn("shard", F.col("__shard")).drop("__key", "__slot", "__shard"))
