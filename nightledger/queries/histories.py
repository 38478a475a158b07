"""Queries that merge, inspect and repair the four SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import audit, history, timelines
from nightledger.operators.joins import union_all
from nightledger.operators.versions import dimension_summary_columns
from nightledger.plans.merging import merge_staging
from nightledger.queries.common import create_scratch_store, create_scratch_warehouse
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    LONG,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.sources.exports import Export
from nightledger.sources.store import Write


def history_merge_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal history after the nightly merge."""
    return _merge_and_read_history(Export(spark, data_dir), TERMINALS)


def history_merge_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card history after the nightly merge."""
    return _merge_and_read_history(Export(spark, data_dir), CARDS)


def history_merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after the nightly merge, which ignores owner-only changes."""
    return _merge_and_read_history(Export(spark, data_dir), ACCOUNTS)


def history_merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client history after the nightly merge, which ignores phone-only changes."""
    return _merge_and_read_history(Export(spark, data_dir), CLIENTS)


def history_upsert_clients_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client history after a merge that tracks every attribute and leaves one open row per changed key."""
    return _merge_and_read_history(
        Export(spark, data_dir), CLIENTS, history.STRICT_POLICY
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that the next merge would insert as new versions."""
    return _union_all_dimensions(Export(spark, data_dir), history.describe_changes)


def pending_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open rows that the next merge would close, flagging those left with an empty validity interval."""
    return _union_all_dimensions(Export(spark, data_dir), history.describe_closings)


def open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open rows of all four histories, including duplicates, exactly as the daily rules join them."""
    histories = Export(spark, data_dir).histories
    return union_all(
        histories.open(dimension).select(
            *dimension_summary_columns(dimension, "open_values")
        )
        for dimension in DIMENSIONS
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that the nightly merge misses: new phones, new owners and reverts to earlier values."""
    return _union_all_dimensions(Export(spark, data_dir), history.overlooked_changes)


def history_rebuild_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history from staging, including owner changes and reverts to earlier values."""
    rebuilt_df = timelines.rebuild_history(
        Export(spark, data_dir).read(ACCOUNTS.staging), ACCOUNTS
    )
    return create_scratch_store(spark).replace(
        Write(ACCOUNTS.history.annotated(version_no=LONG), rebuilt_df)
    )


def history_repair_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the terminal history so that each terminal's versions have no gaps or overlaps."""
    repaired_df = timelines.repair_history(
        Export(spark, data_dir).read(TERMINALS.history), TERMINALS
    )
    return create_scratch_store(spark).replace(Write(TERMINALS.history, repaired_df))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose versions would cause missed or duplicate findings, with one row per integrity violation."""
    return audit.audit_histories(Export(spark, data_dir).histories)


def current_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current card with its account, contract and holder."""
    return Export(spark, data_dir).histories.card_holders()


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client history as an audit trail with one row per attribute change."""
    return timelines.build_change_log(
        Export(spark, data_dir).read(CLIENTS.history), CLIENTS
    )


def _merge_and_read_history(
    export: Export,
    dimension: Dimension,
    policy: history.MergePolicy = history.STANDARD_POLICY,
) -> DataFrame:
    store = create_scratch_warehouse(export, [dimension.staging, dimension.history])
    merge_staging(store, dimension.name, [dimension], policy)
    return store.read(dimension.history)


def _union_all_dimensions(
    export: Export, compare: Callable[[DataFrame, DataFrame, Dimension], DataFrame]
) -> DataFrame:
    return union_all(
        compare(
            export.read(dimension.staging), export.read(dimension.history), dimension
        )
        for dimension in DIMENSIONS
    )
