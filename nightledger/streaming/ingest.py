"""Incrementally update the warehouse from streams of file drops, raw records or staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.drop_names import drop_date
from nightledger.functions.times import date_literal, day_of
from nightledger.operators.deliveries import FACT_TARGET, rejection_reason
from nightledger.operators.history import PER_LOAD_POLICY
from nightledger.plans import nightly
from nightledger.plans.loading import archive_loaded_files, load
from nightledger.plans.merging import merge_rows
from nightledger.plans.reporting import ExternalFactsCache
from nightledger.schemas import DROP_ROWS, FACTS, Dimension
from nightledger.sources.files import has_glob_paths
from nightledger.sources.landing import LandingFolder
from nightledger.sources.scratch import cached
from nightledger.sources.store import Store, Write
from nightledger.streaming.batches import work_off


def watch_landing(
    store: Store, landing: LandingFolder, run_day_only: bool = False
) -> None:
    """Run the nightly pipeline on new files in the landing folder, in date order."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        external_facts_cache = ExternalFactsCache(store)
        # Caching the date column lets each nightly run prune the cached blocks of other dates.
        with cached(batch_df.withColumn("drop_date", drop_date())) as cached_df:
            file_names = [
                row.file_name
                for row in cached_df.select("file_name").distinct().collect()
            ]
            may_have_duplicates = has_glob_paths(landing.folder)
            for day, files in nightly.get_pending_drops(
                store, landing.drops(file_names)
            ).items():
                if may_have_duplicates:
                    with landing.opened(files) as delivery:
                        load(store, delivery)
                else:
                    records_df = cached_df.filter(
                        F.col("drop_date") == date_literal(day)
                    ).drop("drop_date")
                    load(store, landing.delivery(records_df, files))
                nightly.complete_pending_runs(store, run_day_only, external_facts_cache)
        # Archive last: if an executor is lost, the batch is recomputed from its source files.
        archive_loaded_files(store, landing)

    nightly.recover_pending_work(store, landing, run_day_only)
    work_off(landing.stream(), store, "landing", process_batch)


def ingest_facts(store: Store, delivered: DataFrame, days_late: int = 1) -> None:
    """Deduplicate and append transactions, accepting rows up to ``days_late`` days older than their drop.

    Duplicates can arrive at any time, so a watermark cannot bound the deduplication state. The fact
    table serves as that state: each batch is anti-joined against the day partitions it touches.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.finished("ingest", batch_id):
            return
        with cached(batch_df):
            valid_df = batch_df.filter(F.isnull("reason")).select(
                *FACT_TARGET.projection()
            )
            affected_days = {
                day
                for (day,) in valid_df.select(day_of("trans_date").cast("string"))
                .distinct()
                .collect()
            }
            existing_df = store.read(
                FACTS, store.parts(FACTS, affected_days.__contains__)
            )
            new_df = valid_df.distinct().join(
                existing_df.distinct(), FACTS.columns, "left_anti"
            )
            rejected_df = batch_df.filter(F.isnotnull("reason"))
            store.commit(
                "ingest",
                batch_id,
                [Write(FACTS, new_df), Write(DROP_ROWS.quarantine, rejected_df)],
            )

    reason = rejection_reason(list(FACT_TARGET.sources.values()), days_late)
    work_off(delivered.withColumn("reason", reason), store, "ingest", append_batch)


def stream_staging_to_history(
    store: Store, staging_df: DataFrame, dimension: Dimension
) -> None:
    """Merge a stream of complete staging loads, in ascending order, into the dimension's history table."""
    job_name = f"follow_{dimension.name}"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.finished(job_name, batch_id):
            return
        with cached(batch_df):
            merge_rows(
                store, job_name, batch_id, {dimension: batch_df}, PER_LOAD_POLICY
            )

    work_off(staging_df, store, job_name, merge_batch)
