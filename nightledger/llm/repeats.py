"""Skew handling for exact duplicate rows, which hash partitioning cannot spread because even their ids match.

A feed that was loaded repeatedly, or an error page without an id, can make up a third of a corpus.
Such rows are collapsed into counts with map-side aggregation, then exploded again where each copy is needed.
Unlike a row's position in its partition, the resulting copy numbers are deterministic across retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.joins import count_by_key
from nightledger.session import get_shuffle_partitions
from nightledger.sources.scratch import materialize_with_count

_HOT_KEYS_PER_PARTITION = 4


def split_hot_keys(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (cold, hot), where a hot key is a repeated key filling over a quarter of a shuffle partition.

    There are fewer than four hot keys per partition, which bounds the broadcast size. Keys must not be
    null. If the per-key ``counts`` are not given, computing them takes an extra scan. If no key is hot,
    the cold DataFrame is ``df`` itself.
    """
    counts = count_by_key(df, key) if counts is None else counts
    threshold = counts.agg(F.sum("count")).scalar() / (
        _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys, num_hot_keys = materialize_with_count(
        counts.filter(F.col("count") > F.greatest(threshold, F.lit(1))).select(key)
    )
    if not num_hot_keys:
        return df, df.filter(F.lit(False))
    return df.join(F.broadcast(hot_keys), key, "left_anti"), df.join(
        F.broadcast(hot_keys), key, "left_semi"
    )


def collapse_hot_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Collapse the duplicate rows of hot keys into one row with a ``count``. All other rows get a count of 1."""
    cold_df, hot_df = split_hot_keys(df, key)
    singles = cold_df.withColumn("count", F.lit(1).cast("long"))
    # Even an empty union hides that all counts are 1, so Spark could not prune either branch of ``explode_counts``.
    return (
        singles
        if cold_df is df
        else singles.unionByName(hot_df.groupBy(*df.columns).count())
    )


def explode_counts(counted_df: DataFrame, key: str) -> DataFrame:
    """Repeat each row ``count`` times, replacing the count with a zero-based ``copy`` index.

    A row's ``n`` copies are generated in about sqrt(``n``) batches, repartitioned by ``key`` and batch offset.
    """
    count = F.col("count")
    batch_start = F.col("_first")
    batch_size = F.ceil(F.sqrt(count))
    batches = counted_df.filter(count > 1).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, batch_size))
    )
    batches = batches.repartition(
        get_shuffle_partitions(counted_df.sparkSession), key, batch_start
    )
    duplicates = batches.withColumn(
        "copy",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + batch_size, count) - 1)
        ),
    )
    singles = counted_df.filter(count == 1).withColumn("copy", F.lit(0))
    return singles.unionByName(duplicates.drop("_first")).drop("count")


def number_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of rows that are identical in every column."""
    return explode_counts(df.groupBy(*df.columns).count(), key)


def assign_blocks(
    df: DataFrame, key: str, output_col: str, num_blocks: int
) -> DataFrame:
    """Add a zero-based block id as ``output_col``, distributing rows evenly even if they are heavily duplicated."""
    block_id = F.pmod(F.xxhash64(*df.columns, "copy"), num_blocks).cast("int")
    return explode_counts(collapse_hot_duplicates(df, key), key).select(
        *df.columns, block_id.alias(output_col)
    )
