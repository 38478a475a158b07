"""Document keys, row selection by key, and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.repeats import split_hot_keys, explode_counts
from nightledger.sources.scratch import materialize

_RANDOM_BITS = 52


def document_key(*extra_columns: str) -> Column:
    """Return a ``key`` column that identifies a document even if its ``doc_id`` is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64("text", *extra_columns).alias("content")
    ).alias("key")


def select_rows_by_key(
    documents: DataFrame, decisions: DataFrame, key: Column
) -> DataFrame:
    """Select full rows using ``decisions``, which holds each ``key``, its row ``count`` and the ``copies`` to return.

    If several rows share a key, the one whose JSON sorts first represents them all. Hot keys are
    deduplicated before the join. Rows are packed into a struct to avoid column name collisions.
    """
    decisions = materialize(decisions)
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    cold_rows, hot_rows = split_hot_keys(
        documents.select(key, F.struct("*").alias("row")), "key", decisions
    )
    rows = cold_rows.unionByName(hot_rows.groupBy("key").agg(first_row)).join(
        decisions.filter(F.col("copies") > 0), "key"
    )
    unique_rows = rows.filter(F.col("count") == 1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    duplicate_rows = (
        rows.filter(F.col("count") > 1)
        .groupBy("key", F.col("copies").alias("count"))
        .agg(first_row)
    )
    return (
        unique_rows.select("row")
        .union(explode_counts(duplicate_rows, "key").select("row"))
        .select("row.*")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number in (0, 1), hashed from the columns so that it is stable across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANDOM_BITS) + 0.5
    ) / 2**_RANDOM_BITS


def sample_for_training(
    df: DataFrame, hash_column: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample about ``max_rows`` rows, and never more, by hashing a column. Use only for model training.

    An input already within the limit is returned unchanged.
    """
    total_rows = df.count() if total_rows is None else total_rows
    if total_rows <= max_rows:
        return df
    return (
        df.filter(deterministic_uniform(hash_column) < max_rows / total_rows)
        .orderBy(deterministic_uniform(hash_column))
        .limit(max_rows)
    )
