"""Joins and per-key operations that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import get_shuffle_partitions

ORIGIN = "_origin"

# This many fact rows, including the columns added by the rules, use tens of MB per sort.
ROWS_PER_TASK = 250_000

_PIECES_PER_PARTITION = 4


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An input just grouped by the join key breaks the
    first condition, and a later grouping that includes the key breaks the second. Wrapping the keys
    in an identity expression before and after the join hides their partitioning from the planner.
    No broadcast is forced, but Spark may choose one if a side is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {
        key: F.expr(f"if({key} is not null, {key}, null)") for key in keys
    }
    return rows.join(table.withColumns(identity_exprs), keys, how).withColumns(
        identity_exprs
    )


def shuffle_hash_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` as a shuffle hash join, for a table that grows with the warehouse and must not be broadcast.

    Spark would estimate a history table's size from its compressed files, then broadcast many
    times that amount through the driver.
    """
    return lookup(rows, table.hint("shuffle_hash"), on, how)


def sort_merge_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, for tables that grow at a similar rate. Neither is broadcast, and sorts can spill."""
    return lookup(rows, table.hint("merge"), on, how)


def estimate_partitions(rows: DataFrame, count: int | None = None) -> int | None:
    """Return the partition count needed to stay within ``ROWS_PER_TASK``, or None if Spark's default suffices.

    Spark never exceeds the session's shuffle partition count, and it coalesces partitions by
    compressed size, a poor predictor of sort memory. Runs a count action unless ``count`` is given.
    """
    count = rows.count() if count is None else count
    spark = rows.sparkSession
    required_partitions = ceil(count / ROWS_PER_TASK)
    if required_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, get_shuffle_partitions(spark))


def gathered(rows: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Repartition by ``keys``. Spark chooses the partition count unless ``partitions`` is given."""
    return (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )


def deduplicate_rows(rows: DataFrame, partitions: int | None) -> DataFrame:
    """Remove duplicate rows. Spark chooses the partition count unless ``partitions`` is given.

    Spark does no map-side deduplication before an explicit repartition, so a first pass deduplicates
    per input partition. This spreads a heavily duplicated row across tasks, provided that the input
    partitions are no larger than the target task size.
    """
    if not partitions:
        return rows.distinct()
    partially_deduped_df = (
        gathered(with_source_partition_id(rows), [*rows.columns, ORIGIN], partitions)
        .distinct()
        .drop(ORIGIN)
    )
    return gathered(partially_deduped_df, rows.columns, partitions).distinct()


def count_by_key(rows: DataFrame, key: str | list[str]) -> DataFrame:
    return rows.groupBy(key).count()


def propagate_key_counts(counts: DataFrame, links: DataFrame, onward: str) -> DataFrame:
    """Compute the ``count_by_key`` of ``onward`` after a join to ``links``, without joining the underlying rows."""
    key = counts.columns[0]
    joined_df = counts.join(
        links.select(key, onward).distinct().hint("merge"), key, "left"
    )
    return joined_df.groupBy(onward).agg(F.sum("count").alias("count"))


def with_salt_factor(
    rows: DataFrame, counts: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for the row's key, or null if one bucket is enough.

    Each bucket holds up to a quarter of a shuffle partition, so there are at most four hot keys per
    partition, which bounds the broadcast size. ``counts`` only affects how work is split and may be
    approximate. Pass ``partitions`` if the shuffle uses a custom partition count; otherwise buckets
    are sized for the session's count and can be too large for its tasks.
    """
    # Wrap the key in a struct so that null can also match as a hot key.
    key = F.struct(counts.columns[0]).alias("_hot")
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_factor = F.ceil(
        row_fraction
        * _PIECES_PER_PARTITION
        * (partitions or get_shuffle_partitions(rows.sparkSession))
    )
    hot_keys_df = counts.select(key, salt_factor.alias("_pieces")).filter(
        F.col("_pieces") > 1
    )
    return (
        rows.select("*", key)
        .join(F.broadcast(hot_keys_df), "_hot", "left")
        .drop("_hot")
    )


def with_source_partition_id(rows: DataFrame) -> DataFrame:
    """Add the partition ID as ``ORIGIN``, so duplicates co-located by one salted join are spread again by the next."""
    return rows.withColumn(ORIGIN, F.spark_partition_id())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    counts: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Equi-join with explicit salting of hot keys, regardless of the session's skew join settings.

    Only ``table`` rows with hot keys are replicated, once per salt bucket. A row's salt is derived from
    its ``spread_by`` column and input partition, so even exact duplicates are spread out and task
    retries are deterministic. Without ``counts``, ``rows`` is scanned a second time to compute them.
    With ``partitions``, both sides are repartitioned to that count and neither is broadcast.
    """
    counts = count_by_key(rows, key) if counts is None else counts
    salt_factor = F.coalesce("_pieces", F.lit(1))
    partition_id = F.col(ORIGIN) if ORIGIN in rows.columns else F.spark_partition_id()
    rows, table = (with_salt_factor(side, counts, partitions) for side in (rows, table))
    rows = rows.withColumn(
        "_piece", F.pmod(F.hash(spread_by).cast("long") + partition_id, salt_factor)
    )
    table = table.withColumn("_piece", F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    rows, table, join_keys = (
        rows.drop("_pieces"),
        table.drop("_pieces"),
        [key, "_piece"],
    )
    if partitions:
        rows, table = gathered(rows, join_keys, partitions), gathered(
            table, join_keys, partitions
        ).hint("shuffle_hash")
    return rows.join(table, join_keys, how).drop("_piece")


def get_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_columns`` for each key, compared from left to right.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
