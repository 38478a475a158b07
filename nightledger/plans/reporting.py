"""The report step: store a day's fraud findings, and replace them when the day's facts change."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nightledger.fraud import report
from nightledger.functions.times import day_of
from nightledger.plans.loading import run_time_column
from nightledger.plans.warehouse import (
    get_external_folders,
    read_open_histories,
    build_null_quarantine_write,
)
from nightledger.schemas import BY_RUN_DAY, LONG, DATE, FACTS, REPORT, STRING, Table
from nightledger.sources.scratch import create_scratch_folder, scratch_scope
from nightledger.sources.store import DataFolder, Commit, Store, Write

DATED_REPORT = REPORT.annotated(run_date=DATE)

# Findings that match no client, with the trace columns needed to investigate them.
UNMATCHED_FINDINGS = replace(
    DATED_REPORT.quarantine.annotated(**dict.fromkeys(report.TRACE_COLUMNS, STRING)),
    partitioning=BY_RUN_DAY,
)

# A fingerprint of each report's input: the fact row count and the sum of the row hashes.
REPORT_INPUTS = Table(
    "report_inputs", {"run_date": DATE, "facts": LONG, "checksum": STRING}, BY_RUN_DAY
)

# Maps each day to the ``REPORT_INPUTS`` row computed from its current facts, or None if it has no input.
Checksums = Mapping[date, Row | None]


class ExternalFactsCache:
    """Cache that lets the reports within one ``scratch_scope`` share a single scan of the external facts.

    External files have no day partitions to prune, so every rule would otherwise scan them in full for each run date.
    """

    def __init__(self, store: Store):
        self._store, self._first_day = store, date.max
        self._copy: list[DataFolder] = []

    def recent(self, run_date: date) -> list[DataFolder]:
        """Return a lazily created scratch copy of the rows that reports need from this date onward."""
        external_folders = get_external_folders(self._store, FACTS)
        if external_folders and (not self._copy or run_date < self._first_day):
            path = f"{create_scratch_folder(self._store.spark, 'facts')}/data"
            report.filter_recent_facts(
                self._store.read(FACTS, external_folders), run_date
            ).write.parquet(path)
            self._first_day, self._copy = run_date, [DataFolder(FACTS.name, path)]
        return self._copy


def write_report(
    store: Store,
    run_date: date,
    run_time: datetime,
    run_day_only: bool = False,
    adopted: ExternalFactsCache | None = None,
) -> Commit:
    """Write the findings of all four rules in one commit, replacing any existing findings for the date.

    Findings that match no client go to ``UNMATCHED_FINDINGS``. Only facts from the day before the run
    date onward are read.
    """
    cached_folders = adopted.recent(run_date) if adopted else []
    facts_df = _read_facts(
        store,
        store.parts(FACTS, lambda day: day >= str(_previous_day(run_date))),
        cached_folders,
    )
    findings_df = report.build_traced_findings(
        facts_df, read_open_histories(store), run_date
    )
    checksums_df = _compute_checksums(store, [run_date], cached_folders)
    return _replace_reports(
        store,
        run_date,
        [run_date],
        findings_df,
        checksums_df,
        run_time,
        [run_date] if run_day_only else [],
    )


@scratch_scope()
def report_days(
    store: Store,
    days: Sequence[date],
    run_time: datetime | None = None,
    own_days: Collection[date] = (),
    checksums: Checksums | None = None,
) -> None:
    """Write or replace the reports for multiple days, in one commit and one pass over their facts.

    Each report covers its day and the last hour of the previous day, and defaults to its scheduled run time.
    Reports for ``own_days`` exclude findings from the previous day. Supplied ``checksums`` are not recomputed.
    """
    if days:
        findings_df = report.build_findings_by_day(
            _read_report_inputs(store, days), read_open_histories(store), max(days)
        )
        checksums_df = (
            _compute_checksums(store, days)
            if checksums is None
            else _checksums_to_df(store, days, checksums)
        )
        _replace_reports(store, "", days, findings_df, checksums_df, run_time, own_days)


def report_unreported_days(store: Store) -> None:
    """Backfill a report for every day that has facts but no report."""
    reported_days = _latest_report_commits(store).keys()
    # A day's partition feeds only its own report and the next day's, so skip it if both exist.
    skipped_days = {
        str(day)
        for day, next_day in pairwise(sorted(reported_days))
        if day == _previous_day(next_day)
    }
    facts_df = store.read(
        FACTS, store.parts(FACTS, lambda day: day not in skipped_days)
    )
    has_facts = F.bool_or(day_of("trans_date") == F.col("run_date")).alias("has_facts")
    checksums_df = (
        report.with_run_dates(facts_df)
        .groupBy("run_date")
        .agg(*_checksum_columns(), has_facts)
        .where("has_facts")
    )
    checksums = {row.run_date: row for row in checksums_df.drop("has_facts").collect()}
    report_days(store, sorted(checksums.keys() - reported_days), checksums=checksums)


def find_stale_report_dates(
    store: Store, checksums: Checksums | None = None
) -> list[date]:
    """Return the days whose facts have changed since their report was written.

    Facts are read only for days whose folders have changed, and not at all if ``checksums`` is given.
    Dropping facts through retention does not make a report stale.
    """
    checksums = _compute_changed_checksums(store) if checksums is None else checksums
    if not checksums:
        return []
    stored_df = store.read(
        REPORT_INPUTS, _folders_for_days(store, REPORT_INPUTS, list(checksums))
    )
    stored_checksums = {row.run_date: row for row in stored_df.collect()}
    return sorted(
        day
        for day, current_checksum in checksums.items()
        if current_checksum != stored_checksums.get(day)
    )


def reissue(store: Store, run_time: datetime) -> list[date]:
    """Regenerate all stale reports in one commit and return their dates. Other reports are left unchanged."""
    checksums = _compute_changed_checksums(store)
    stale_days = find_stale_report_dates(store, checksums)
    report_commits = _latest_report_commits(store)
    report_days(
        store,
        stale_days,
        run_time,
        [
            day
            for day in stale_days
            if str(day) in report_commits[day].notes["own_days"]
        ],
        checksums,
    )
    return stale_days


def read_report(store: Store, run_date: date) -> DataFrame:
    """Read the stored report rows for one date."""
    return store.read(REPORT, _folders_for_days(store, REPORT, [run_date]))


def read_all_reports(store: Store) -> DataFrame:
    """Read the stored report rows for all dates, each with its ``run_date``."""
    return store.read(DATED_REPORT).select("run_date", *REPORT.columns)


def _replace_reports(
    store: Store,
    key: object,
    days: Sequence[date],
    findings_df: DataFrame,
    checksums_df: DataFrame,
    run_time: datetime | None,
    own_days: Collection[date],
) -> Commit:
    findings_df = findings_df.where(
        ~F.col("run_date").isin(list(own_days))
        | (day_of("fraud_dt") == F.col("run_date"))
    )
    report_write = build_null_quarantine_write(
        DATED_REPORT,
        findings_df.withColumn("report_dt", run_time_column(run_time, "run_date")),
    )
    writes = [
        replace(report_write, quarantine=UNMATCHED_FINDINGS),
        Write(REPORT_INPUTS, checksums_df),
    ]
    replaced_folders = [
        folder
        for table in (REPORT, UNMATCHED_FINDINGS, REPORT_INPUTS)
        for folder in _folders_for_days(store, table, days)
    ]
    metadata = {
        "run_time": str(run_time),
        "folders": {str(day): len(_input_fact_folders(store, [day])) for day in days},
        "own_days": [str(day) for day in own_days],
    }
    return store.commit("report", key, writes, release=replaced_folders, notes=metadata)


def _latest_report_commits(store: Store) -> dict[date, Commit]:
    return {
        date.fromisoformat(day): commit
        for commit in store.steps("report")
        for day in commit.notes["folders"]
    }


def _read_facts(
    store: Store, folders: Sequence[DataFolder], cached_folders: Sequence[DataFolder]
) -> DataFrame:
    """Read the facts in ``folders``. Any ``cached_folders`` from ``ExternalFactsCache`` replace the external files."""
    return store.read(
        FACTS,
        (
            [*cached_folders, *(folder for folder in folders if folder.partition)]
            if cached_folders
            else folders
        ),
    )


def _read_report_inputs(
    store: Store, days: Sequence[date], cached_folders: Sequence[DataFolder] = ()
) -> DataFrame:
    return report.build_inputs_by_day(
        _read_facts(store, _input_fact_folders(store, days), cached_folders), days
    )


def _compute_checksums(
    store: Store, days: Sequence[date], cached_folders: Sequence[DataFolder] = ()
) -> DataFrame:
    return (
        _read_report_inputs(store, days, cached_folders)
        .groupBy("run_date")
        .agg(*_checksum_columns())
    )


def _checksum_columns() -> list[Column]:
    checksum = F.sum(F.xxhash64(*FACTS.columns).cast("decimal(20)")).cast("string")
    return [F.count("*").alias("facts"), checksum.alias("checksum")]


def _checksums_to_df(
    store: Store, days: Sequence[date], checksums: Checksums
) -> DataFrame:
    rows = [checksums[day].asDict() for day in days if checksums[day]]
    schema = REPORT_INPUTS.schema
    return store.spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _compute_changed_checksums(store: Store) -> Checksums:
    """Compute checksums for the days whose fact folders have changed since their report, other than by retention."""
    retention_cutoff = max(
        (day for commit in store.steps("retention") for day in commit.key.split(",")),
        default="",
    )
    changed_days = [
        day
        for day, commit in _latest_report_commits(store).items()
        if str(_previous_day(day)) > retention_cutoff
        and (
            _input_fact_folders(store, [day], commit.number)
            or len(_input_fact_folders(store, [day]))
            != commit.notes["folders"][str(day)]
        )
    ]
    if not changed_days:
        return {}
    return dict.fromkeys(changed_days) | {
        row.run_date: row for row in _compute_checksums(store, changed_days).collect()
    }


def _input_fact_folders(
    store: Store, days: Sequence[date], after_commit: int = 0
) -> list[DataFolder]:
    """Return the fact folders that the reports for these days read."""
    return _folders_for_days(
        store, FACTS, [*days, *map(_previous_day, days)], after_commit
    )


def _folders_for_days(
    store: Store, table: Table, days: Sequence[date], after_commit: int = 0
) -> list[DataFolder]:
    return store.parts(table, set(map(str, days)).__contains__, after_commit)


def _previous_day(day: date) -> date:
    return day - timedelta(days=day > date.min)
