"""The load step: split ingested rows into the staging tables and the fact table.

A date's files may arrive in any number of batches. Each batch adds only the rows not already loaded
for that date, so reloading a file is idempotent.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import day_of, interval_literal, timestamp_literal
from nightledger.operators.deliveries import (
    FACT_TARGET,
    TARGETS,
    Target,
    with_drop_date,
    filter_on_date_rows,
    rejection_reason,
    build_target_rows,
)
from nightledger.operators.joins import union_all
from nightledger.schemas import LONG, DATE, DROP_ROWS, FACTS, Table
from nightledger.sources.landing import IngestBatch, LandingFolder
from nightledger.sources.store import Commit, Store, Write, new_folder_path

log = logging.getLogger(__name__)

# Offset from the start of a drop's date to its scheduled run.
NIGHTLY_RUN_DELAY = timedelta(days=1, hours=3)

# Ingested rows rejected from the fact table, each with its rejection reason.
REJECTED_ROWS = DROP_ROWS.quarantine.annotated(row_no=LONG)


def scheduled_run_time(drop_date: date) -> datetime:
    """Return a drop's scheduled run time, in the night after its date."""
    return (
        datetime.combine(min(drop_date, date.max - timedelta(days=1)), time())
        + NIGHTLY_RUN_DELAY
    )


def run_time_column(run_time: datetime | None, date_column: str) -> Column:
    """Return ``run_time`` as a column, defaulting to the scheduled run time for the date in ``date_column``."""
    return (
        timestamp_literal(run_time)
        if run_time
        else F.col(date_column).cast("timestamp_ntz")
        + interval_literal(NIGHTLY_RUN_DELAY)
    )


def load(
    store: Store,
    batch: IngestBatch,
    load_time: datetime | None = None,
    targets: Sequence[Target] = TARGETS,
) -> Commit:
    """Load a batch of any number of dates in one commit. ``load_time`` defaults to each date's scheduled run time.

    A row with a null is quarantined for the tables that require the value, and still loads into the
    others. Every row that is neither a fact nor a duplicate of one is also written to ``REJECTED_ROWS``.
    """
    return commit_load(
        store, batch, load_time, build_load_writes(store, batch, load_time, targets)
    )


def load_files(
    store: Store,
    landing: LandingFolder,
    file_names: Collection[str],
    load_time: datetime | None = None,
) -> list[str]:
    """Load and archive the given files. Returns the names of unreadable files, which stay in the landing folder."""
    if not file_names:
        return []
    with landing.opened(file_names) as batch:
        load(store, batch, load_time)
    archive_loaded_files(store, landing)
    return sorted(batch.unreadable)


def build_load_writes(
    store: Store,
    batch: IngestBatch,
    load_time: datetime | None,
    targets: Sequence[Target] = TARGETS,
) -> list[Write]:
    """Build the batch's write for each table. The query plans do not grow with the number of dates."""
    on_date_df = filter_on_date_rows(
        batch.rows.filter(~F.col("malformed")), batch.suffix
    )
    metrics = {"days": F.collect_set("drop_date").cast("array<string>")}
    writes = []
    for target in targets:
        target_df = build_target_rows(on_date_df, target).withColumn(
            "start_dt", run_time_column(load_time, "drop_date")
        )
        table = _with_lineage_columns(target.table)
        writes.append(Write(table, target_df, table.quarantine, metrics))

    reason = rejection_reason(list(FACT_TARGET.sources.values()), suffix=batch.suffix)
    validated_df = batch.rows.withColumn(
        "reason", F.when(F.col("malformed"), "malformed").otherwise(reason)
    )
    rejected_df = with_drop_date(
        validated_df.filter(F.isnotnull("reason")), batch.suffix
    )
    writes += [Write(REJECTED_ROWS, rejected_df), *batch.rejects]

    loads_by_date = get_loads_by_date(store)
    if first_load_by_date := {
        str(day): loads_by_date[day][0].number
        for day in loads_by_date and loads_by_date.keys() & batch.dates()
    }:
        return [
            _exclude_loaded_rows(
                store,
                write,
                first_load_by_date.keys(),
                min(first_load_by_date.values()),
            )
            for write in writes
        ]
    return writes


def commit_load(
    store: Store,
    batch: IngestBatch,
    load_time: datetime | None,
    writes: Sequence[Write],
) -> Commit:
    """Commit the writes and record the batch's file names for ``archive_loaded_files``."""
    for name, error in batch.unreadable.items():
        log.warning(
            "Refused %s, which is not a readable transaction workbook: %s", name, error
        )
    # Use a separate manifest: a large drop has too many file names for the commit log, which every later run reads.
    manifest_path = (
        f"{new_folder_path('_loaded_files')}/names.json" if batch.file_names else None
    )
    if manifest_path:
        store.path(manifest_path).create_text(json.dumps(batch.file_names))
    metadata = {"load_time": load_time and str(load_time), "file_list": manifest_path}
    return store.commit("load", writes=writes, notes=metadata)


def get_unarchived_loads(store: Store) -> list[Commit]:
    archived_load_numbers = {commit.key for commit in store.steps("archive")}
    return [
        commit
        for commit in store.steps("load")
        if commit.notes["file_list"] and str(commit.number) not in archived_load_numbers
    ]


def archive_loaded_files(store: Store, landing: LandingFolder) -> None:
    """Archive the files of every committed load that has not been archived yet."""
    for commit in get_unarchived_loads(store):
        landing.archive(json.loads(store.path(commit.notes["file_list"]).read_text()))
        store.commit("archive", commit.number)


def get_loads_by_date(store: Store) -> dict[date, list[Commit]]:
    """Return the loads that added on-date rows, in date order. A misdated file does not mark its date as loaded."""
    loads_by_date: dict[date, list[Commit]] = {}
    for commit in store.steps("load"):
        for day in {
            day
            for metrics in commit.tallies.values()
            for day in metrics.get("days", ())
        }:
            loads_by_date.setdefault(date.fromisoformat(day), []).append(commit)
    return dict(sorted(loads_by_date.items()))


def get_load_stats(store: Store) -> DataFrame:
    """Count on-date rows read, loaded and rejected per drop and table, as stored. Only ``rows_read`` includes duplicates."""
    stored_df = union_all(
        store.read(_with_lineage_columns(table))
        .select("drop_date", "copies")
        .withColumns(
            {"target": F.lit(target.table.name), "loaded": F.lit(table is target.table)}
        )
        for target in TARGETS
        for table in (target.table, target.table.quarantine)
    )
    return (
        stored_df.filter(F.isnotnull("drop_date"))
        .groupBy("drop_date", "target")
        .agg(
            F.sum("copies").alias("rows_read"),
            F.count_if("loaded").alias("rows_loaded"),
            F.count_if(~F.col("loaded")).alias("rows_rejected"),
        )
    )


def _with_lineage_columns(table: Table) -> Table:
    """Extend the table schema with each row's drop date and its number of occurrences in the batch."""
    return table.annotated(drop_date=DATE, copies=LONG)


def _exclude_loaded_rows(
    store: Store, write: Write, days: Collection[str], first_load_number: int
) -> Write:
    """Remove from the write any rows added to its table or quarantine since these days were first loaded."""
    is_fact_table = write.table.name == FACTS.name
    existing_df = union_all(
        store.read(
            write.table,
            store.parts(
                table,
                days.__contains__ if is_fact_table else None,
                after=first_load_number - 1,
            ),
        )
        for table in filter(None, (write.table, write.quarantine))
    )
    if is_fact_table:
        # Maintenance jobs may have rewritten the facts without their lineage columns.
        existing_df = existing_df.withColumn("drop_date", day_of("trans_date"))
    # Join on a struct so that the comparison is null-safe.
    join_key = F.struct(
        *(name for name in write.table.columns if name not in ("start_dt", "copies"))
    )
    # Force a sort-merge join: there is one key per row of a drop, too many to broadcast through the driver.
    existing_keys_df = (
        existing_df.select(join_key.alias("_values")).distinct().hint("merge")
    )
    return replace(
        write,
        rows=write.rows.withColumn("_values", join_key).join(
            existing_keys_df, "_values", "left_anti"
        ),
    )
