"""Partition documents into shards of equal byte size using fixed virtual slots.

Each record hashes to one of thousands of fixed slots. A small, versioned shard map assigns each
slot to a shard. Adding or rebalancing shards updates the map, and only the records in reassigned
slots have to move.

Records are hashed by text, so duplicates share a shard and cannot leak across shards. A slot that
grows too large to balance, for example because of a huge group of duplicates, is marked as split:
its records are rehashed by id across all slots.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.llm.documents import deterministic_uniform
from nightledger.llm.expressions import array_literal
from nightledger.llm.repeats import collapse_hot_duplicates, explode_counts
from nightledger.session import get_shuffle_partitions
from nightledger.sources.files import HadoopPath

NUM_SLOTS = 4096

# A slot is split when it exceeds this fraction of the average shard size in bytes.
_HOT_SLOT_SHARE = 0.75
_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class ShardMap:
    """A slot-to-shard mapping: ``owners`` holds each slot's shard, and ``split`` lists the slots rehashed by id."""

    version: int
    shards: int
    owners: list[int]
    split: list[int]

    def moved_slots(self, previous: ShardMap) -> list[int]:
        """Return the slots whose records may have changed shard since the ``previous`` version."""
        reassigned = {
            slot
            for slot, owner in enumerate(self.owners)
            if owner != previous.owners[slot]
        }
        return sorted(reassigned | set(self.split) - set(previous.split))


class ShardMapStore:
    """An append-only store of shard maps, with one immutable file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopPath(spark, folder)

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def read(self, version: int) -> ShardMap:
        return ShardMap(**json.loads(self._file(version).read_text()))

    def latest(self) -> ShardMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def rebalance(
        self, documents: DataFrame, num_shards: int, num_slots: int = NUM_SLOTS
    ) -> ShardMap:
        """Rebalance the latest map using the current slot sizes, and save a new version if it changed.

        ``num_slots`` applies only to the first version. If two writers start from the same version, the second fails.
        """
        latest = self.latest() or ShardMap(0, 0, [-1] * num_slots, [])
        num_slots = len(latest.owners)
        if not 1 <= num_shards <= num_slots:
            raise ValueError(f"{num_slots} slots make 1 to {num_slots} shards")
        slot_bytes = compute_slot_bytes(documents, num_slots, latest.split)
        hot_slots = {
            slot
            for slot, size in enumerate(slot_bytes)
            if size > _HOT_SLOT_SHARE * sum(slot_bytes) / num_shards
        }
        split_slots = sorted(hot_slots.union(latest.split))
        if split_slots != latest.split:
            slot_bytes = compute_slot_bytes(documents, num_slots, split_slots)

        owners = rebalance_slots(latest.owners, slot_bytes, num_shards)
        if (num_shards, owners, split_slots) == (
            latest.shards,
            latest.owners,
            latest.split,
        ):
            return latest
        new_map = ShardMap(latest.version + 1, num_shards, owners, split_slots)
        self._file(new_map.version).publish_text(json.dumps(asdict(new_map)))
        return new_map

    def _file(self, version: int) -> HadoopPath:
        return self._folder / f"{version:06}.json"


def record_size() -> Column:
    """Return the size of the text in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def virtual_slot(num_slots: int, split_slots: Sequence[int]) -> Column:
    text_slot = F.pmod(F.xxhash64("text"), num_slots)
    return (
        F.when(
            text_slot.isin(list(split_slots)), F.pmod(F.xxhash64("doc_id"), num_slots)
        )
        .otherwise(text_slot)
        .cast("int")
    )


def compute_slot_bytes(
    documents: DataFrame, num_slots: int, split_slots: Sequence[int]
) -> list[int]:
    """Return the total bytes in each slot. Collects at most one row per slot to the driver."""
    bytes_by_slot = dict(
        documents.groupBy(virtual_slot(num_slots, split_slots))
        .agg(F.sum(record_size()))
        .collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]


def rebalance_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], num_shards: int
) -> list[int]:
    """Return a slot-to-shard assignment that roughly equalises shard sizes while moving little data.

    A shard releases only slots that fit within its excess load. Released and unassigned slots go to
    the least loaded shard, largest slot first. Empty slots are assigned round-robin.
    """
    owners, loads = list(owners), [0] * num_shards
    for owner, size in zip(owners, slot_bytes):
        if owner in range(num_shards):
            loads[owner] += size

    target_load = sum(slot_bytes) / num_shards
    unassigned = []
    for slot in sorted(range(len(owners)), key=lambda slot: -slot_bytes[slot]):
        if owners[slot] not in range(num_shards):
            unassigned.append(slot)
        elif 0 < slot_bytes[slot] <= loads[owners[slot]] - target_load:
            loads[owners[slot]] -= slot_bytes[slot]
            unassigned.append(slot)
    for i, slot in enumerate(unassigned):
        owners[slot] = loads.index(min(loads)) if slot_bytes[slot] else i % num_shards
        loads[owners[slot]] += slot_bytes[slot]
    return owners


def assign_shards(documents: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or replace each row's ``virtual_slot``, ``shard`` and contiguous, zero-based ``position`` in the shard.

    Each shard is ordered by a hash of id and text, which mixes sources and is independent of the
    input partitioning. Null ids and texts are hashed like any other value. Duplicate rows share a
    slot and get consecutive positions.

    To avoid numbering a whole shard in one task, the hash is range-bucketed (the ``lane`` column) and
    cumulative bucket counts give each bucket's offset. A heavily duplicated row goes through the window
    once, with its count; detecting such rows reads only the ids.
    """
    num_buckets = -(
        -_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(documents.sparkSession)
        // shard_map.shards
    )
    df = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id").alias("key"),
        virtual_slot(len(shard_map.owners), shard_map.split).alias("virtual_slot"),
        deterministic_uniform("doc_id", "text").alias("order"),
    )
    shard = array_literal(shard_map.owners, "int")[F.col("virtual_slot")]
    df = df.withColumns({"shard": shard, "lane": F.floor(F.col("order") * num_buckets)})

    preceding_buckets = (
        Window.partitionBy("shard")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = df.groupBy("shard", "lane").count()
    offsets = bucket_counts.select(
        "shard",
        "lane",
        F.zeroifnull(F.sum("count").over(preceding_buckets)).alias("first"),
    )
    # Single and collapsed rows are exploded from separate sorts, so the ordering must break all ties between them.
    bucket_window = Window.partitionBy("shard", "lane").orderBy(
        "order", "row.doc_id", "count"
    )
    offset_in_bucket = F.zeroifnull(
        F.sum("count").over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    # Safe to broadcast: there are a few buckets per shuffle partition and shard, regardless of data size.
    counted_df = collapse_hot_duplicates(df, "key").join(
        F.broadcast(offsets), ["shard", "lane"], "left"
    )
    numbered_df = explode_counts(
        counted_df.withColumn("first", F.col("first") + offset_in_bucket), "key"
    )
    numbered_df = numbered_df.withColumn("position", F.col("first") + F.col("copy"))

    row = F.col("row")
    for name in ("virtual_slot", "shard", "position"):
        row = row.withField(name, F.col(name))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder, partitioned by shard with each file sorted by position."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
