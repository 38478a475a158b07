"""Queries that apply the fraud rules to all stored days and summarize the alerts for the fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud import alerts, summaries
from nightledger.fraud.verdicts import get_latest_verdicts
from nightledger.queries.common import create_scratch_store
from nightledger.schemas import CASE_REVIEWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.store import Write


def fraud_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert per distinct transaction and triggered rule, partitioned by day."""
    return create_scratch_store(spark).replace(
        Write(
            alerts.ALERTS, alerts.alerts(_flagged_transactions(Export(spark, data_dir)))
        )
    )


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transactions, amounts and clients by day, per rule and across all rules."""
    export = Export(spark, data_dir)
    return summaries.build_daily_summary(
        _flagged_transactions(export), export.read(FACTS)
    )


def fraud_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten clients for follow-up, ranked by rules triggered, then flagged amount."""
    return summaries.top_clients(_flagged_transactions(Export(spark, data_dir)))


def fraud_terminal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each terminal's rate of flagged transactions with the rate for its city."""
    export = Export(spark, data_dir)
    return summaries.compute_terminal_alert_rates(
        _flagged_transactions(export), export.read(FACTS), export.histories
    )


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's alerts into cases for investigators."""
    return summaries.cases(_flagged_transactions(Export(spark, data_dir)))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the analysts' verdicts."""
    export = Export(spark, data_dir)
    return summaries.compute_rule_metrics(
        _flagged_transactions(export),
        export.read(FACTS),
        get_latest_verdicts(export.read(CASE_REVIEWS)),
    )


def _flagged_transactions(export: Export) -> DataFrame:
    return alerts.flag_transactions(export.read(FACTS), export.histories)
