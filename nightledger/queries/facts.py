"""Maintenance, data quality checks and denormalized views of the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import audit, facts
from nightledger.plans import fact_upkeep
from nightledger.queries.common import create_scratch_store, create_scratch_warehouse
from nightledger.schemas import DROP_ROWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.store import Write


def fact_partition_load(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 5, 1),
    last_day: date = date(2020, 5, 3),
) -> DataFrame:
    """Load facts into a fixed range of daily partitions and quarantine rows outside that range."""
    return fact_upkeep.load_day_range(
        create_scratch_store(spark),
        Export(spark, data_dir).read(FACTS),
        first_day,
        last_day,
    )


def fact_retention(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Write facts partitioned by day, drop the oldest partitions, and report what was dropped and retained."""
    store = create_scratch_store(spark)
    store.replace(Write(FACTS, Export(spark, data_dir).read(FACTS)))
    return fact_upkeep.drop_oldest_partitions(store, days)


def fact_upsert_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected rows by transaction ID and return the fact table."""
    export = Export(spark, data_dir)
    return fact_upkeep.upsert_deliveries(
        create_scratch_warehouse(export, [FACTS]), export.read(DROP_ROWS)
    )


def lost_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered transactions that the load's date filter discards and that are never loaded otherwise."""
    export = Export(spark, data_dir)
    return facts.find_lost_deliveries(export.read(DROP_ROWS), export.read(FACTS))


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and flag transaction IDs that have conflicting rows."""
    return fact_upkeep.deduplicate(
        create_scratch_warehouse(Export(spark, data_dir), [FACTS])
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no open history row, which make the rules skip rows or report no client."""
    export = Export(spark, data_dir)
    return audit.find_orphan_keys(export.read(FACTS), export.histories)


def transaction_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every transaction enriched with its current account, holder and terminal, partitioned by day."""
    export = Export(spark, data_dir)
    enriched_df = facts.with_current_details(export.read(FACTS), export.histories)
    return create_scratch_store(spark).replace(Write(facts.MART, enriched_df))


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each transaction for contract and passport expiry using the versions valid at transaction time."""
    export = Export(spark, data_dir)
    return facts.check_expiry_as_of(export.read(FACTS), export.histories)
