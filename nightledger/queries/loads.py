"""Queries that load delivered rows into the warehouse and reconcile the rows that are not loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import deliveries
from nightledger.plans import loading, reconciling
from nightledger.queries.common import (
    EXPORT_DATE,
    create_scratch_landing,
    create_scratch_store,
)
from nightledger.schemas import DROP_LINES, DROP_ROWS, DROP_WORKBOOKS, TERMINALS, STRING
from nightledger.sources import bulk_text, text_drops
from nightledger.sources.exports import Export
from nightledger.sources.landing import IngestBatch, TextLanding, WorkbookLanding
from nightledger.sources.scratch import cached, create_scratch_folder
from nightledger.sources.store import Write


def load_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every drop in the landing folder, archive its files, and return row counts per table."""
    store = create_scratch_store(spark)
    landing = create_scratch_landing(Export(spark, data_dir))
    loading.load_files(
        store, landing, [name for files in landing.drops().values() for name in files]
    )
    return loading.get_load_stats(store)


def load_text_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the text drops, quarantine malformed ones, and return row counts per table."""
    store = create_scratch_store(spark)
    lines_df = text_drops.skip_headers(Export(spark, data_dir).read(DROP_LINES))
    quarantine_writes = [
        Write(text_drops.REJECTED_LINES, text_drops.get_malformed_records(lines_df))
    ]
    with cached(text_drops.get_valid_records(lines_df)) as valid_df:
        loading.load(
            store, IngestBatch.of(valid_df, TextLanding.suffix, quarantine_writes)
        )
    return loading.get_load_stats(store)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a landing folder of workbooks and reconcile every delivered file and row."""
    landing = WorkbookLanding(spark, create_scratch_folder(spark, "landing"))
    landing.deliver(Export(spark, data_dir).read(DROP_WORKBOOKS))
    return reconciling.reconcile(create_scratch_store(spark), landing)


def on_date_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows selected for loading, with their drop date, before they are split into tables."""
    return deliveries.filter_on_date_rows(Export(spark, data_dir).read(DROP_ROWS))


def load_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions dated on their drop date into the fact table and return it."""
    return _load(spark, data_dir, deliveries.FACT_TARGET)


def load_stg_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the terminals from each drop and return the staging table."""
    return _load(spark, data_dir, deliveries.TERMINAL_TARGET)


def load_stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cards from each drop and return the staging table."""
    return _load(spark, data_dir, deliveries.CARD_TARGET)


def load_stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the accounts from each drop and return the staging table."""
    return _load(spark, data_dir, deliveries.ACCOUNT_TARGET)


def load_stg_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the clients from each drop and return the staging table."""
    return _load(spark, data_dir, deliveries.CLIENT_TARGET)


def drop_file_inventory(
    spark: SparkSession, data_dir: str, last_loaded: date = EXPORT_DATE
) -> DataFrame:
    """Return each delivered file's drop date, load status, and number of rows dated on that day."""
    return deliveries.build_file_inventory(
        Export(spark, data_dir).read(DROP_ROWS), last_loaded
    )


def drop_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivered rows that cannot be fully loaded, and return each row's rejection reason."""
    rejected_df = deliveries.get_rejected_rows(Export(spark, data_dir).read(DROP_ROWS))
    quarantined_df = create_scratch_store(spark).replace(
        Write(DROP_ROWS.quarantine.annotated(missing_columns=STRING), rejected_df)
    )
    return quarantined_df.select(
        "file_name", "trans_id", "trans_date", "reason", "missing_columns"
    )


def parse_text_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid records from the text drops as typed rows, and quarantine malformed ones."""
    records_df = text_drops.parse_records(
        text_drops.skip_headers(Export(spark, data_dir).read(DROP_LINES))
    )
    table_write = Write(
        text_drops.TEXT_ROWS, records_df, text_drops.REJECTED_LINES, redistribute=False
    )
    return create_scratch_store(spark).replace(table_write)


def text_drop_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the text drops, and return each line's rejection reason."""
    malformed_df = text_drops.get_malformed_records(
        text_drops.skip_headers(Export(spark, data_dir).read(DROP_LINES))
    )
    return create_scratch_store(spark).replace(
        Write(text_drops.REJECTED_LINES, malformed_df)
    )


def bulk_text_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged terminals as bulk-load text, and return each line with the values parsed from it."""
    table = TERMINALS.staging
    folder = f"{create_scratch_folder(spark, 'bulk')}/text"
    bulk_text.write_bulk_text(Export(spark, data_dir).read(table), table, folder)
    return bulk_text.read_bulk_text(spark, table, folder)


def _load(spark: SparkSession, data_dir: str, target: deliveries.Target) -> DataFrame:
    store = create_scratch_store(spark)
    delivered_df = Export(spark, data_dir).read(DROP_ROWS)
    loading.load(store, IngestBatch.of(delivered_df), targets=[target])
    return store.read(target.table)
