"""Build SCD Type 2 histories and change logs from each key's time-ordered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.operators.joins import get_top_row_per_key, lookup
from nightledger.operators.sequences import LagSpec, with_lags, with_running_sum
from nightledger.operators.versions import version_ordering, with_next_start
from nightledger.schemas import OPEN_END_DATE, Dimension


def rebuild_history(staging_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild a history from staging alone, tracking every attribute and numbering versions from 1.

    If a key has several rows in one load, the row with the greatest attribute values is kept.
    """
    deduped_df = get_top_row_per_key(
        staging_df, [dimension.key, "start_dt"], dimension.attributes
    )
    numbered_df = with_running_sum(
        _drop_unchanged_versions(deduped_df, dimension),
        version_ordering(dimension),
        "version_no",
        F.lit(1),
    )
    end_dt = F.coalesce("next_start", timestamp_literal(OPEN_END_DATE))
    return with_next_start(numbered_df, dimension).select(
        *dimension.staging.columns, end_dt.alias("end_dt"), "version_no"
    )


def repair_history(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Remove gaps, overlaps and consecutive duplicate versions from each key's history.

    Among rows with the same start_dt, the one with the latest end_dt is kept. The last version takes
    the end_dt of the key's last row, so a closed key stays closed.
    """
    deduped_df = get_top_row_per_key(
        history_df, [dimension.key, "start_dt"], ["end_dt", *dimension.attributes]
    )
    last_end_df = get_top_row_per_key(
        history_df, [dimension.key], ["start_dt", "end_dt"]
    ).drop("start_dt")
    versions_df = with_next_start(
        _drop_unchanged_versions(deduped_df.drop("end_dt"), dimension), dimension
    )
    return lookup(versions_df, last_end_df, dimension.key).select(
        *dimension.staging.columns, F.coalesce("next_start", "end_dt").alias("end_dt")
    )


def build_change_log(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings."""
    ordering = version_ordering(dimension, "end_dt", *dimension.attributes)
    versions_df = with_running_sum(
        history_df.distinct(), ordering, "version_no", F.lit(1)
    )
    versions_df = with_lags(
        versions_df, ordering, LagSpec("old", F.struct(*dimension.attributes))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute_name"),
            F.col(f"old_1.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in dimension.attributes
    ]
    return (
        versions_df.filter(F.col("version_no") > 1)
        .select(
            dimension.key,
            "version_no",
            F.inline(F.array(*comparisons)),
            F.col("start_dt").alias("changed_at"),
        )
        .filter(F.col("old_value") != F.col("new_value"))
    )


def _drop_unchanged_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop rows whose attributes match the key's previous row. Expects one row per key and start_dt."""
    attributes = F.struct(*dimension.attributes)
    lagged_df = with_lags(df, version_ordering(dimension), LagSpec("old", attributes))
    return lagged_df.filter(~attributes.eqNullSafe(F.col("old_1"))).drop("old_1")
