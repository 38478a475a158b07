"""The nightly run: load a drop, archive its files, merge the histories and write the report.

Each step is committed atomically, so a restarted run resumes at the first unfinished step.
Additional files for the last loaded date trigger another run, whose report replaces the date's
previous one. ``run_day_only`` is passed through to the report step.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from nightledger.plans.loading import (
    archive_loaded_files,
    load_files,
    get_loads_by_date,
    scheduled_run_time,
)
from nightledger.plans.merging import merge_staging
from nightledger.plans.reporting import ExternalFactsCache, read_report, write_report
from nightledger.schemas import DIMENSIONS, FACTS, REPORT
from nightledger.sources.landing import LandingFolder
from nightledger.sources.scratch import scratch_scope
from nightledger.sources.store import Store

log = logging.getLogger(__name__)


class DropRefused(Exception):
    """Raised when the requested drop, or one of its files, cannot be processed."""


class RunRecord(NamedTuple):
    """Counts of the rows added by one date's completed runs, and of the rows in its report."""

    run_date: date
    facts_loaded: int
    rows_staged: int
    versions_added: int
    report_rows: int


def run_day(
    store: Store,
    landing: LandingFolder,
    drop_date: date,
    run_time: datetime,
    allow_empty: bool = False,
    run_day_only: bool = False,
) -> DataFrame:
    """Process one date's pending files end to end and return its report. Rerunning is idempotent.

    A date that has never had a file is rejected unless ``allow_empty`` is set. Unreadable files raise
    an error listing their names, after the other files have been processed.
    """
    archive_loaded_files(store, landing)
    complete_pending_runs(store, run_day_only)
    files = landing.drops().get(drop_date, [])
    has_report = store.finished("report", drop_date)
    last_loaded_date = last_loaded(store)
    if has_report and not files and (drop_date < last_loaded_date or not allow_empty):
        return read_report(store, drop_date)
    if drop_date < last_loaded_date:
        raise DropRefused(
            f"the drop of {drop_date} is older than the last one loaded, of {last_loaded_date}"
        )
    if not files and not allow_empty:
        raise DropRefused(f"{landing.folder} holds no drop of {drop_date}")

    unreadable_files = load_files(store, landing, files, run_time)
    complete_pending_runs(store, run_day_only)
    if unreadable_files:
        raise DropRefused(
            f"not readable as transaction workbooks: {', '.join(unreadable_files)}"
        )
    return finish_day(store, drop_date, run_time, run_day_only)


def finish_day(
    store: Store,
    run_date: date,
    run_time: datetime,
    run_day_only: bool = False,
    facts_cache: ExternalFactsCache | None = None,
) -> DataFrame:
    """Complete the remaining steps of the run at ``run_time`` for an already loaded drop, and return the date's report."""
    report_commits = [
        commit for commit in store.steps("report") if commit.key == str(run_date)
    ]
    last_load_number = max(
        (commit.number for commit in get_loads_by_date(store).get(run_date, [])),
        default=0,
    )
    if (
        all(commit.notes["run_time"] != str(run_time) for commit in report_commits)
        or report_commits[-1].number < last_load_number
    ):
        merge_staging(store, run_date)
        write_report(store, run_date, run_time, run_day_only, facts_cache)
    return read_report(store, run_date)


@scratch_scope()
def catch_up(store: Store, landing: LandingFolder, run_day_only: bool = False) -> None:
    """Resume any interrupted work, then process all pending files in date order."""
    recover_pending_work(store, landing, run_day_only)
    facts_cache = ExternalFactsCache(store)
    for files in get_pending_drops(store, landing.drops()).values():
        load_files(store, landing, files)
        complete_pending_runs(store, run_day_only, facts_cache)


def recover_pending_work(
    store: Store, landing: LandingFolder, run_day_only: bool = False
) -> None:
    """Archive loaded files, merge the warehouse's initial staging data and complete interrupted runs."""
    archive_loaded_files(store, landing)
    if not get_loads_by_date(store):
        merge_staging(store, "opening")
    complete_pending_runs(store, run_day_only)


def complete_pending_runs(
    store: Store,
    run_day_only: bool = False,
    facts_cache: ExternalFactsCache | None = None,
) -> None:
    """Complete the run of each date with rows loaded since its report. Files without new on-date rows trigger no run."""
    report_number_by_date = {
        commit.key: commit.number for commit in store.steps("report")
    }
    for drop_date, (*_, last_load) in get_loads_by_date(store).items():
        if report_number_by_date.get(str(drop_date), 0) < last_load.number:
            run_time = datetime.fromisoformat(
                last_load.notes["load_time"] or str(scheduled_run_time(drop_date))
            )
            finish_day(store, drop_date, run_time, run_day_only, facts_cache)


def get_pending_drops(
    store: Store, drops: Mapping[date, list[str]]
) -> dict[date, list[str]]:
    """Return the files dated on or after the last loaded date. Older files are skipped with a warning.

    An older drop would make stale attributes the current versions in the histories. Its transactions
    can still be loaded with ``fact_upkeep.upsert_late_drops``.
    """
    last_loaded_date = last_loaded(store)
    for drop_date, files in drops.items():
        if drop_date < last_loaded_date:
            log.warning(
                "Refused %d file(s) of %s: the last drop loaded is of %s",
                len(files),
                drop_date,
                last_loaded_date,
            )
    return {
        drop_date: files
        for drop_date, files in sorted(drops.items())
        if drop_date >= last_loaded_date
    }


def last_loaded(store: Store) -> date:
    """Return the latest date with a loaded drop or a nightly report, or ``date.min`` if there is none."""
    commit_dates = [
        date.fromisoformat(commit.key)
        for kind in ("create", "report")
        for commit in store.steps(kind)
        if commit.key
    ]
    return max([*commit_dates, *get_loads_by_date(store)], default=date.min)


def get_run_log(store: Store) -> list[RunRecord]:
    """Return one record per processed drop date, in date order. A multi-date load is attributed to its first date."""
    merge_commits = store.steps("merge")
    report_commits = {commit.key: commit for commit in store.steps("report")}
    records, seen_load_numbers = [], set()
    for drop_date, loads in get_loads_by_date(store).items():
        load_metrics = [
            load.tallies for load in loads if load.number not in seen_load_numbers
        ]
        seen_load_numbers.update(load.number for load in loads)
        fact_count, *staged_counts = (
            sum(
                metrics[table.name]["stored"]
                for metrics in load_metrics
                if table.name in metrics
            )
            for table in (FACTS, *(dimension.staging for dimension in DIMENSIONS))
        )
        version_count = sum(
            sum(commit.notes["versions"].values())
            for commit in merge_commits
            if commit.key == str(drop_date)
        )
        if report_commit := report_commits.get(str(drop_date)):
            records.append(
                RunRecord(
                    drop_date,
                    fact_count,
                    sum(staged_counts),
                    version_count,
                    report_commit.tallies[REPORT.name]["stored"],
                )
            )
    return records
