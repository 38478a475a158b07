"""Merge staged rows into a slowly changing dimension (SCD type 2) history.

A merge detects new versions, closes the open rows for their keys and appends the versions. A
``MergePolicy`` defines what counts as a new version. No policy closes a key just because it is
missing from staging, since a drop contains only the keys that were active that day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.operators.joins import lookup, shuffle_hash_lookup
from nightledger.operators.versions import (
    dimension_summary_columns,
    is_open,
    get_latest_rows,
    with_next_start,
)
from nightledger.schemas import OPEN_END_DATE, Dimension


def detect_changes(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return staged rows, including duplicates, whose key and tracked attributes match no open or closed history row."""
    existing_df = history.select(*dimension.compared).distinct()
    return shuffle_hash_lookup(
        staging, existing_df, dimension.compared, "left_anti"
    ).select(*dimension.staging.columns)


def _get_all_changes(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    return detect_changes(staging, history, dimension).withColumn(
        "end_dt", timestamp_literal(OPEN_END_DATE)
    )


def _get_latest_change(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    compare_columns = list(dimension.types)
    current_df = history.filter(is_open()).select(*compare_columns).distinct()
    last_starts_df = history.groupBy(dimension.key).agg(
        F.max("start_dt").alias("last_start")
    )
    changed_df = lookup(
        get_latest_rows(staging, dimension), current_df, compare_columns, "left_anti"
    )
    return (
        lookup(changed_df, last_starts_df, dimension.key)
        .filter(F.isnull("last_start") | (F.col("last_start") < F.col("start_dt")))
        .select(
            *dimension.staging.columns, timestamp_literal(OPEN_END_DATE).alias("end_dt")
        )
    )


def _get_changes_per_load(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    # A version starts at the first load that contains it and ends at the next load with a change
    # for its key. Both can be computed for all loads at once, which avoids looping over them.
    changed_df = detect_changes(staging, history, dimension).distinct()
    first_loads_df = changed_df.groupBy(*dimension.compared).agg(
        F.min("start_dt").alias("start_dt")
    )
    versions_df = (
        lookup(changed_df, first_loads_df, first_loads_df.columns, "left_semi")
        if dimension.untracked
        else first_loads_df
    )

    join_keys = [dimension.key, "start_dt"]
    loads_df = with_next_start(first_loads_df.select(*join_keys).distinct(), dimension)
    end_dt = F.coalesce("next_start", timestamp_literal(OPEN_END_DATE))
    return lookup(versions_df, loads_df, join_keys).select(
        *dimension.staging.columns, end_dt.alias("end_dt")
    )


def _has_open_end_sentinel() -> Column:
    return F.col("end_dt") == timestamp_literal(OPEN_END_DATE)


@dataclass(frozen=True)
class MergePolicy:
    """Defines which versions a merge inserts and which history rows it closes for their keys."""

    new_versions: Callable[[DataFrame, DataFrame, Dimension], DataFrame]
    closes: Callable[[], Column]


# The nightly merge. Every row from ``detect_changes`` becomes an open version, even if several share a key.
STANDARD_POLICY = MergePolicy(_get_all_changes, _has_open_end_sentinel)
# Tracks all attributes, treats reverts to earlier values as changes, and leaves one open row per changed key.
STRICT_POLICY = MergePolicy(_get_latest_change, is_open)
# Equivalent to deduplicating each load (the rows sharing a start_dt) and merging the loads one by one, in order.
PER_LOAD_POLICY = MergePolicy(_get_changes_per_load, _has_open_end_sentinel)


def merge(
    staging: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    policy: MergePolicy = STANDARD_POLICY,
) -> DataFrame:
    """Merge the staged rows and return the full updated history."""
    return merge_versions(
        history, policy.new_versions(staging, history, dimension), dimension, policy
    )


def merge_versions(
    history: DataFrame,
    versions_df: DataFrame,
    dimension: Dimension,
    policy: MergePolicy,
) -> DataFrame:
    """Close each changed key's open rows at the start of its earliest new version, and append the versions.

    Closed rows pass through unchanged, so ``history`` can be just the subset that contains the open rows.
    """
    end_dt = F.coalesce(F.when(policy.closes(), F.col("closed_at")), "end_dt")
    existing_df = shuffle_hash_lookup(
        history, _get_closing_times(versions_df, dimension), dimension.key
    )
    return existing_df.select(
        *dimension.staging.columns, end_dt.alias("end_dt")
    ).unionByName(versions_df)


def describe_changes(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview each change in the standard merge: whether its key is new and how many rows it would close."""
    open_counts_df = history.groupBy(dimension.key).agg(
        F.count_if(STANDARD_POLICY.closes()).alias("open_rows")
    )
    return lookup(
        detect_changes(staging, history, dimension), open_counts_df, dimension.key
    ).select(
        *dimension_summary_columns(dimension, "new_values"),
        F.isnull("open_rows").alias("is_new_key"),
        F.zeroifnull("open_rows").alias("closes_rows"),
    )


def describe_closings(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview which rows the standard merge would close and when, flagging those closed at or before their start."""
    closing_times_df = _get_closing_times(
        detect_changes(staging, history, dimension), dimension
    )
    return lookup(
        history.filter(STANDARD_POLICY.closes()),
        closing_times_df,
        dimension.key,
        "inner",
    ).select(
        *dimension_summary_columns(dimension, "old_values"),
        "closed_at",
        (F.col("closed_at") <= F.col("start_dt")).alias("is_voided"),
    )


def overlooked_changes(
    staging: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return keys whose latest staged row differs from every open row but is ignored by the standard merge.

    The ``reason`` is ``untracked`` if only an untracked attribute differs, and ``closed_version``
    if the key reverted to the values of a closed row.
    """
    attributes = F.struct(*dimension.attributes)
    latest_df = get_latest_rows(staging, dimension).select(
        *dimension.compared, "start_dt", attributes.alias("staged")
    )
    stored_df = history.select(
        *dimension.compared, is_open().alias("is_open"), attributes.alias("stored")
    )
    return (
        lookup(stored_df, latest_df, dimension.compared, "inner")
        .groupBy(F.col(dimension.key).alias("entity_key"), "start_dt")
        .agg(
            F.bool_or("is_open").alias("matches_open_row"),
            F.bool_or(F.col("is_open") & (F.col("stored") == F.col("staged"))).alias(
                "is_in_force"
            ),
        )
        .filter(~F.col("is_in_force"))
        .select(
            F.lit(dimension.name).alias("dimension"),
            "entity_key",
            "start_dt",
            F.when(F.col("matches_open_row"), "untracked")
            .otherwise("closed_version")
            .alias("reason"),
        )
    )


def _get_closing_times(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    return versions_df.groupBy(dimension.key).agg(F.min("start_dt").alias("closed_at"))
