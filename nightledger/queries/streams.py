"""Queries that run the streaming jobs on an export. Where order matters, days are replayed oldest first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.plans.nightly import get_run_log
from nightledger.queries.common import (
    EXPORT_DATE,
    records_to_df,
    create_scratch_landing,
    create_scratch_store,
    create_scratch_warehouse,
)
from nightledger.schemas import DROP_ROWS, FACTS, TERMINALS
from nightledger.sources.exports import Export
from nightledger.streaming import declines, detectors, ingest
from nightledger.streaming.replay import DAYS_PER_BATCH, ReplaySource


def stream_drop_folder(
    spark: SparkSession, data_dir: str, last_loaded: date = EXPORT_DATE
) -> DataFrame:
    """Watch the landing folder, process each available drop, and return the run log for the new days."""
    export = Export(spark, data_dir)
    store = create_scratch_warehouse(export, last_loaded=last_loaded)
    ingest.watch_landing(store, create_scratch_landing(export))
    return records_to_df(
        spark,
        [record for record in get_run_log(store) if record.run_date > last_loaded],
        "run_date date, facts_loaded bigint, rows_staged bigint, versions_added bigint, report_rows bigint",
    )


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered rows into an empty fact table exactly once, accepting rows up to one day late."""
    store = create_scratch_store(spark)
    ingest.ingest_facts(store, Export(spark, data_dir).stream(DROP_ROWS))
    return store.read(FACTS)


def stream_terminal_history(
    spark: SparkSession, data_dir: str, days_at_once: int = DAYS_PER_BATCH
) -> DataFrame:
    """Merge a stream of staging loads into the terminal history, one load at a time, and return the history."""
    export = Export(spark, data_dir)
    store = create_scratch_warehouse(export, [TERMINALS.history])
    source = ReplaySource(export.read(TERMINALS.staging), "start_dt", days_at_once)
    while source.deliver():
        ingest.stream_staging_to_history(store, source.stream, TERMINALS)
    return store.read(TERMINALS.history)


def stream_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired-passport and expired-contract alerts raised on the transaction stream."""
    export = Export(spark, data_dir)
    store = create_scratch_store(spark)
    detectors.stream_expired_document_alerts(
        store, export.stream(FACTS), export.histories
    )
    return store.read(detectors.EXPIRED_DOCUMENT_ALERTS)


def stream_two_cities(
    spark: SparkSession, data_dir: str, days_at_once: int = DAYS_PER_BATCH
) -> DataFrame:
    """Detect city changes within an hour on the transaction stream, across batch and day boundaries."""
    export = Export(spark, data_dir)
    return _run_detector(
        export,
        detectors.create_city_change_detector(
            create_scratch_store(spark), export.histories
        ),
        days_at_once,
    )


def stream_amount_probing(
    spark: SparkSession, data_dir: str, days_at_once: int = DAYS_PER_BATCH
) -> DataFrame:
    """Detect amount probing on the transaction stream, across batch and day boundaries."""
    return _run_detector(
        Export(spark, data_dir),
        detectors.create_card_testing_detector(create_scratch_store(spark)),
        days_at_once,
    )


def stream_terminal_declines(
    spark: SparkSession, data_dir: str, days_at_once: int = DAYS_PER_BATCH
) -> DataFrame:
    """Return the sliding 20-minute windows in which a terminal declined at least three transactions."""
    store = create_scratch_store(spark)
    source = ReplaySource(
        Export(spark, data_dir).read(FACTS), "trans_date", days_at_once
    )
    while source.deliver():
        if not source.waiting_days:
            declines.mark_end_of_feed(store, source.last_day)
        declines.process_decline_stream(store, source.stream)
    return store.read(declines.DECLINE_BURSTS)


def _run_detector(
    export: Export, detector: detectors.SequenceDetector, days_at_once: int
) -> DataFrame:
    source = ReplaySource(export.read(FACTS), "trans_date", days_at_once)
    while source.deliver():
        detector.follow(source.stream)
    detector.close_last_day()
    return detector.store.read(detector.alerts)
