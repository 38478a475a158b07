"""Load a whole landing folder and reconcile the counts to verify that no file or row was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.drop_names import date_in_name
from nightledger.operators.joins import union_all
from nightledger.plans.loading import (
    REJECTED_ROWS,
    archive_loaded_files,
    commit_load,
    build_load_writes,
    get_unarchived_loads,
)
from nightledger.schemas import LONG, DATE, FACTS, STRING, Table
from nightledger.sources.landing import IngestBatch, LandingFolder
from nightledger.sources.store import Commit, Store, Write

# Maps each rejection reason to its count column in the audit table.
REJECT_COUNT_COLUMNS = {
    "malformed": "rows_malformed",
    "no_trans_date": "rows_undated",
    "other_day": "rows_other_day",
    "missing_value": "rows_incomplete",
}
_COUNT_COLUMNS = [
    "rows_total",
    *REJECT_COUNT_COLUMNS.values(),
    "rows_copied",
    "rows_loaded",
]

FILE_AUDIT = Table(
    "file_accounts",
    {
        "file_name": STRING,
        "drop_date": DATE,
        "status": STRING,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
    },
    nullable=True,
)


class ReconciliationError(Exception):
    """Raised when the stored row counts do not match the file audit records."""


def reconcile(store: Store, landing: LandingFolder) -> DataFrame:
    """Load every readable drop file in the folder and return the audit records of all files seen so far.

    A file's status is ``ignored`` (by name), ``undated``, ``refused`` (unreadable) or ``loaded``. Each row
    of a loaded file is a fact, a duplicate of a stored row, or quarantined with its file name, row number
    and reason. Among duplicates, the row from the first file by name becomes the fact. Files are archived
    only after their counts have been verified against the tables. A redelivered file gets a new audit
    record only if its outcome differs.
    """
    _verify_and_archive(store, landing)
    file_names = landing.file_names()
    with landing.opened(
        [name for files in landing.drops(file_names).values() for name in files]
    ) as batch:
        writes = build_load_writes(store, batch, None)
        audit_df = _build_file_audit(
            landing,
            file_names,
            batch,
            {write.table.name: write.rows for write in writes},
        )
        existing_audit_df = (
            store.read(FILE_AUDIT)
            .select("file_name", "status", F.lit(True).alias("known"))
            .distinct()
        )
        is_new_outcome = F.isnull("known") | (
            F.col("rows_copied") < F.col("rows_total")
        )
        new_audit_df = audit_df.join(
            existing_audit_df, ["file_name", "status"], "left"
        ).filter(is_new_outcome)
        if batch.file_names or not new_audit_df.isEmpty():
            commit_load(store, batch, None, [*writes, Write(FILE_AUDIT, new_audit_df)])
    _verify_and_archive(store, landing)
    return store.read(FILE_AUDIT)


def verify_load(store: Store, load: Commit) -> None:
    """Read back a load's output and check the fact and quarantine row counts against its audit records."""
    audit_df, facts_df, rejected_df = (
        store.read(table, store.parts(table, after=load.number - 1, until=load.number))
        for table in (FILE_AUDIT, FACTS, REJECTED_ROWS)
    )
    column_by_reason = {None: "rows_loaded", **REJECT_COUNT_COLUMNS}
    expected_counts = (
        audit_df.agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in column_by_reason.values()
            )
        )
        .first()
        .asDict()
    )
    reason_counts_df = (
        rejected_df.select("reason")
        .union(facts_df.select(F.lit(None)))
        .groupBy("reason")
        .count()
    )
    actual_counts = dict.fromkeys(column_by_reason.values(), 0) | {
        column_by_reason[reason]: count for reason, count in reason_counts_df.collect()
    }
    if actual_counts != expected_counts:
        raise ReconciliationError(
            f"load {load.number} accounts for {expected_counts}, but has stored {actual_counts}"
        )


def _verify_and_archive(store: Store, landing: LandingFolder) -> None:
    for load in get_unarchived_loads(store):
        if FILE_AUDIT.name in load.tallies:
            verify_load(store, load)
    archive_loaded_files(store, landing)


def _build_file_audit(
    landing: LandingFolder,
    file_names: list[str],
    batch: IngestBatch,
    new_rows_by_table: dict[str, DataFrame],
) -> DataFrame:
    def get_file_status(name: str) -> str:
        if not landing.takes(name):
            return "ignored"
        if not date_in_name(name):
            return "undated"
        return "refused" if name in batch.unreadable else "loaded"

    files_df = landing.spark.createDataFrame(
        [(name, date_in_name(name), get_file_status(name)) for name in file_names],
        "file_name string, drop_date date, status string",
    )
    outcomes_df = union_all(
        [
            batch.rows.select("file_name", F.lit("delivered").alias("outcome")),
            new_rows_by_table[FACTS.name]
            .filter(F.isnull("reason"))
            .select("file_name", F.lit("loaded").alias("outcome")),
            new_rows_by_table[REJECTED_ROWS.name].select(
                "file_name", F.col("reason").alias("outcome")
            ),
        ]
    )
    column_by_outcome = {
        "delivered": "rows_total",
        "loaded": "rows_loaded",
        **REJECT_COUNT_COLUMNS,
    }
    counts_df = outcomes_df.groupBy("file_name").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for outcome, name in column_by_outcome.items()
        ),
        F.sum(F.when(F.col("outcome") == "delivered", 1).otherwise(-1)).alias(
            "rows_copied"
        ),
    )
    counts_if_loaded = {
        name: F.when(F.col("status") == "loaded", F.zeroifnull(name))
        for name in _COUNT_COLUMNS
    }
    return files_df.join(counts_df, "file_name", "left").withColumns(counts_if_loaded)
