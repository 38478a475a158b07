"""Queries for the daily fraud report and its four detection rules."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud import patterns, report
from nightledger.plans import fact_upkeep, merging, reporting
from nightledger.plans.loading import scheduled_run_time
from nightledger.plans.warehouse import read_open_histories
from nightledger.queries.common import EXPORT_DATE, create_scratch_warehouse
from nightledger.schemas import DROP_ROWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.store import Store


def fraud_expired_passport(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Rule 1: find transactions on the run date that were made with an expired passport."""
    return _findings_for_rule(
        Export(spark, data_dir), run_date, patterns.EXPIRED_PASSPORT
    )


def fraud_expired_contract(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Rule 2: find transactions on the run date whose account contract has expired."""
    return _findings_for_rule(
        Export(spark, data_dir), run_date, patterns.EXPIRED_CONTRACT
    )


def fraud_two_cities(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Rule 3: find consecutive transactions on one account in different cities within an hour."""
    return _findings_for_rule(Export(spark, data_dir), run_date, patterns.TWO_CITIES)


def fraud_amount_probing(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Rule 4: find a success after three declines with decreasing amounts on one card within 20 minutes."""
    return _findings_for_rule(
        Export(spark, data_dir), run_date, patterns.AMOUNT_PROBING
    )


def fraud_report(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Append the findings of all four rules to the report table and return the stored rows."""
    return reporting.read_report(
        _build_store_with_report(Export(spark, data_dir), run_date), run_date
    )


def fraud_report_own_day(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the report limited to the run date's transactions, so that successive reports do not overlap."""
    return reporting.read_report(
        _build_store_with_report(Export(spark, data_dir), run_date, run_day_only=True),
        run_date,
    )


def unnamed_findings(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the findings quarantined for having no matching client, with their transaction, card and account."""
    quarantined_df = _build_store_with_report(Export(spark, data_dir), run_date).read(
        reporting.UNMATCHED_FINDINGS
    )
    return quarantined_df.select("fraud_dt", "fraud_type", *report.TRACE_COLUMNS)


def report_restatement(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the findings that are added, removed or change in count after merging pending history changes."""
    export = Export(spark, data_dir)
    run_time = scheduled_run_time(run_date)
    store = create_scratch_warehouse(export)
    merging.merge_staging(store, run_date)
    before_df = report.build_findings(
        export.read(FACTS), export.histories, run_date, run_time
    )
    after_df = report.build_findings(
        export.read(FACTS), read_open_histories(store), run_date, run_time
    )
    return report.diff_reports(before_df, after_df)


def reissue_outdated_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2020, 5, 6, 12)
) -> DataFrame:
    """Backfill reports for all stored days, upsert late and corrected transactions, and reissue stale reports."""
    export = Export(spark, data_dir)
    store = create_scratch_warehouse(export)
    reporting.report_unreported_days(store)
    fact_upkeep.upsert_deliveries(store, export.read(DROP_ROWS))
    reporting.reissue(store, run_time)
    return reporting.read_all_reports(store)


def _build_store_with_report(
    export: Export, run_date: date, run_day_only: bool = False
) -> Store:
    store = create_scratch_warehouse(export)
    reporting.write_report(store, run_date, scheduled_run_time(run_date), run_day_only)
    return store


def _findings_for_rule(export: Export, run_date: date, fraud_type: str) -> DataFrame:
    return report.build_findings(
        export.read(FACTS),
        export.histories,
        run_date,
        scheduled_run_time(run_date),
        [fraud_type],
    )
