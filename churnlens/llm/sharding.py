"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, thousands of them. What is measured
and moved is the slot: bytes are summed per slot, and a small slot-to-shard map
says where each slot lives. The map is versioned. Rebalancing edits it, moving
as few slots as the new sizes need, and every other record stays where it is.
"""

from __future__ import annotations

import heapq
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir

SLOTS = 4096
# How far a shard may be above the mean before slots are moved.
TOLERANCE = 0.01
MAP_SCHEMA = "version int, shards array<int>"


@dataclass(frozen=True)
class SlotMap:
    """Version ``version`` of the map: slot i lives in shard ``shards[i]``."""

    version: int
    shards: tuple[int, ...]


def new_map(slot_bytes: Sequence[int], shards: int) -> SlotMap:
    """Version 1: slots by falling size, each to the shard that has least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + slot_bytes[slot], shard))
    return SlotMap(1, tuple(placed))


def rebalance(current: SlotMap, slot_bytes: Sequence[int], shards: int) -> SlotMap:
    """The next version for new sizes or another number of shards.

    Slots of shards that no longer exist go, largest first, to the emptiest
    shard. Then slots move from the fullest shard that has one to give to the
    emptiest, until no shard is more than ``TOLERANCE`` above the mean and the
    emptiest not more than that below it. Other slots stay.
    """
    loads, placed = [0] * shards, list(current.shards)
    for slot, shard in enumerate(placed):
        if shard < shards:
            loads[shard] += slot_bytes[slot]
    for slot in sorted((s for s, shard in enumerate(placed) if shard >= shards), key=lambda s: (-slot_bytes[s], s)):
        placed[slot] = min(range(shards), key=lambda s: (loads[s], s))
        loads[placed[slot]] += slot_bytes[slot]
    held = [[] for _ in range(shards)]
    for slot, shard in enumerate(placed):
        held[shard].append(slot)
    mean = sum(loads) / shards
    while True:
        empty, *others = sorted(range(shards), key=lambda s: (loads[s], s))
        short = loads[empty] < (1 - TOLERANCE) * mean
        for full in reversed(others):
            gap = loads[full] - loads[empty]
            fitting = [s for s in held[full] if 0 < slot_bytes[s] < gap] if short or loads[full] > (1 + TOLERANCE) * mean else []
            if fitting:
                break
        else:
            return SlotMap(current.version + 1, tuple(placed))
        slot = min(fitting, key=lambda s: (abs(gap / 2 - slot_bytes[s]), s))
        held[full].remove(slot)
        held[empty].append(slot)
        placed[slot] = empty
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store the map beside its earlier versions, in a folder of its own, so that jobs may save side by side."""
    row = (slot_map.version, list(slot_map.shards))
    spark.createDataFrame([row], MAP_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, uuid.uuid4().hex))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap | None:
    """The given version of the stored map, or the latest; None if there is none.

    If two jobs saved the same version, every reader takes the same one of them.
    """
    try:
        stored = spark.read.schema(MAP_SCHEMA).parquet(os.path.join(folder, "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if version is not None:
        stored = stored.where(F.col("version") == version)
    row = stored.orderBy(F.desc("version"), "shards").first()
    return SlotMap(row["version"], tuple(row["shards"])) if row else None


def shard_documents(
    docs: DataFrame, shards: int, slots: int = SLOTS, current: SlotMap | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> tuple[DataFrame, SlotMap]:
    """Place every row of ``docs`` and return the placement with the map that it follows.

    Placement: (id, size, text_crc32, virtual_slot, shard, position), position
    being gapless from 0 within a shard. ``size`` is the text's UTF-8 bytes
    (null: none) plus 8 for the id. With ``current``, that map is rebalanced
    instead of making a new one. Rows without an id hash by their text; repeated
    rows share a slot and have positions of their own; an empty table gives an
    empty placement.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(docs[text_col], F.lit(""))
    crc = F.crc32(text)
    key = F.when(docs[id_col].isNull(), F.xxhash64(F.lit("no id"), crc)).otherwise(F.xxhash64(docs[id_col].cast("long")))
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), crc.alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    ).checkpoint()
    # One row per slot, however many records there are.
    totals = {r["virtual_slot"]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect()}
    slot_bytes = [totals[s]["b"] if s in totals else 0 for s in range(slots)]
    slot_map = rebalance(current, slot_bytes, shards) if current else new_map(slot_bytes, shards)
    before, places = [0] * shards, []
    for slot, shard in enumerate(slot_map.shards):
        places.append((slot, shard, before[shard]))
        before[shard] += totals[slot]["n"] if slot in totals else 0
    places = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, slot_start long"))
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    placed = rows.withColumn("at", F.row_number().over(inside)).join(places, "virtual_slot")
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard",
        (F.col("slot_start") + F.col("at") - 1).alias("position"),
    ), slot_map
