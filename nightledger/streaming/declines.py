"""Detect bursts of declined transactions per terminal, using sliding windows and a watermark.

A duplicate can arrive until its window closes, so every row must be retained until then. Rows are
buffered in a day-partitioned table, which avoids a state store's per-row lookup, write and eviction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import MICROSECOND, from_ticks, to_ticks
from nightledger.functions.values import is_declined, sum_amounts
from nightledger.operators.joins import shuffle_hash_lookup
from nightledger.schemas import (
    BY_TRANS_DAY,
    LONG,
    FACTS,
    TIMESTAMP,
    MONEY_TOTAL,
    STRING,
    Partitioning,
    Table,
)
from nightledger.sources.files import HadoopPath
from nightledger.sources.store import Store, Write
from nightledger.streaming.batches import work_off

# Event time is bucketed into slots. Windows slide by one slot and span WINDOW_SLOTS slots.
SLOT, WINDOW_SLOTS = timedelta(minutes=10), 2
MIN_DECLINES = 3
# Rows arrive out of order within a day, so a row can lag the latest event time by just under a day.
WATERMARK_DELAY = timedelta(days=1)

DECLINE_BURSTS = Table(
    "decline_bursts",
    {
        "terminal": STRING,
        "window_start": TIMESTAMP,
        "transactions": LONG,
        "declined": LONG,
        "declined_cards": LONG,
        "declined_amt": MONEY_TOTAL,
    },
    Partitioning("window_day", "cast(window_start as date)"),
)
BUFFER = Table("decline_bursts_buffer", FACTS.types, BY_TRANS_DAY, nullable=True)


def process_decline_stream(store: Store, transactions_df: DataFrame) -> None:
    """Buffer the available transactions and append the bursts whose windows the watermark has passed.

    A late row is not counted in any window that has already been written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = {"newest": F.max(to_ticks(F.col("trans_date"), SLOT))}
        write = Write(
            BUFFER,
            batch_df.filter(F.isnotnull("trans_date")),
            tallies=metrics,
            redistribute=False,
        )
        commit = store.finished(BUFFER.name, batch_id) or store.commit(
            BUFFER.name, batch_id, [write]
        )
        if latest_slot := commit.tallies[BUFFER.name].get("newest"):
            _finalize_windows(
                store, latest_slot - WATERMARK_DELAY // SLOT - WINDOW_SLOTS + 1
            )

    work_off(transactions_df, store, BUFFER.name, process_batch)
    if feed_end_days := [
        name.removesuffix(".txt") for name in _marker_folder(store).names()
    ]:
        _finalize_windows(store, _first_slot_after(max(feed_end_days)))


def mark_end_of_feed(store: Store, last_day: date) -> None:
    """Mark ``last_day`` as the end of the feed, so that the next run also finalizes that day's windows."""
    marker = _marker_folder(store) / f"{last_day}.txt"
    if not marker.exists():
        marker.publish_text(str(last_day))


def decline_bursts(transactions_df: DataFrame) -> DataFrame:
    """Return the windows in which a terminal declined at least three transactions, after deduplication.

    Only declined transactions determine whether a window is a burst. Every aggregation is partially
    computed before its shuffle, so a hot terminal does not skew a single task and no row holds a
    set of cards.
    """
    slot = to_ticks(F.col("trans_date"), SLOT).alias("slot")
    window_keys = ["terminal", "first_slot"]
    window_start_slots = F.explode(
        F.sequence(F.col("slot") - (WINDOW_SLOTS - 1), "slot")
    )
    facts_df = transactions_df.select(*FACTS.columns)
    declines_df = (
        facts_df.filter(is_declined())
        .distinct()
        .select("*", slot)
        .withColumn("first_slot", window_start_slots)
    )
    window_stats_df = (
        declines_df.filter(F.isnotnull("card_num"))
        .groupBy(*window_keys)
        .agg(
            F.count("*").alias("declined"),
            F.count_distinct("card_num").alias("declined_cards"),
            sum_amounts("amt").alias("declined_amt"),
        )
    )
    bursts_df = window_stats_df.filter(F.col("declined") >= MIN_DECLINES)

    slot_counts_df = (
        facts_df.distinct()
        .groupBy("terminal", slot)
        .count()
        .withColumn("first_slot", window_start_slots)
    )
    totals = shuffle_hash_lookup(
        slot_counts_df, bursts_df, window_keys, "inner"
    ).groupBy(*bursts_df.columns)
    window_start = from_ticks(F.col("first_slot") * (SLOT // MICROSECOND))
    totals = totals.agg(F.sum("count").alias("transactions")).withColumn(
        "window_start", window_start
    )
    return totals.select(*DECLINE_BURSTS.columns)


def _finalize_windows(store: Store, end_slot: int) -> None:
    """Append the open windows starting before ``end_slot`` and evict expired buffer partitions, in one commit."""
    start_slot = max(
        (commit.notes["until"] for commit in store.steps(DECLINE_BURSTS.name)),
        default=0,
    )
    if end_slot <= start_slot:
        return
    in_input_range = to_ticks(F.col("trans_date"), SLOT).between(
        start_slot, end_slot + WINDOW_SLOTS - 2
    )
    in_output_range = to_ticks(F.col("window_start"), SLOT).between(
        start_slot, end_slot - 1
    )
    write = Write(
        DECLINE_BURSTS,
        decline_bursts(store.read(BUFFER).filter(in_input_range)).filter(
            in_output_range
        ),
    )
    expired_parts = store.parts(BUFFER, lambda day: _first_slot_after(day) <= end_slot)
    store.remove_released(
        store.commit(
            DECLINE_BURSTS.name,
            end_slot,
            [write],
            release=expired_parts,
            notes={"until": end_slot},
        )
    )


def _first_slot_after(day: str) -> int:
    """Return the first slot of the following day, using the same numbering as ``to_ticks``."""
    return timedelta(days=date.fromisoformat(day).toordinal() + 1) // SLOT


def _marker_folder(store: Store) -> HadoopPath:
    return HadoopPath(store.spark, store.checkpoint_folder("feed_end_markers"))
