"""Partitioned Parquet tables with a journal that records completed commits.

Plain Parquet has no transactions, and a nightly job can fail at any point. Every write therefore goes
to a new folder, and becomes visible only once a journal entry references it::

    <root>/fact_transactions/batch=<id>/trans_day=2020-05-03/part-*.parquet
    <root>/_journal/00000007.json
    <root>/step_history/batch=<id>/part-*.parquet

One entry publishes all the tables of a commit atomically. Nothing is overwritten, so a failed commit
leaves only orphaned folders that readers ignore. A store supports one writer at a time. Every 64th entry
also includes a snapshot of the live folders, and earlier commits are compacted into ``step_history``.
That interval bounds both the entries read when opening a store and the commits held in memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.schemas import DIMENSIONS, WAREHOUSE_TABLES, Table
from nightledger.session import run_in_parallel, apply_default_settings
from nightledger.sources import views
from nightledger.sources.files import HadoopPath, escape_glob
from nightledger.sources.steps import DataFolder, Commit, CommitLog

# Number of hash buckets for a table's distribution key within a partition. Files store each row's bucket and
# are sorted by bucket and key. Small buckets share a file; a bucket is split only if it is too large for one.
DISTRIBUTION_BUCKETS = 8
BUCKET_COLUMN = "key_bucket"

PUBLISH = "publish"
LOG_COMPACTION_INTERVAL = 64

_QUARANTINED = "quarantined"
_COMMIT_LOG = "step_history"


@dataclass(frozen=True)
class Write:
    """A pending write to a table. If ``quarantine`` is set, rows with a non-null ``reason`` are routed there.

    ``tallies`` are aggregate metrics over all rows, collected during the write. Disabling ``redistribute``
    skips the shuffle before the write, which suits input where each task holds few table partitions.
    """

    table: Table
    rows: DataFrame
    quarantine: Table | None = None
    tallies: Mapping[str, Column] = field(default_factory=dict)
    redistribute: bool = True

    def __post_init__(self) -> None:
        if self.quarantine and not self.table.partitioning:
            raise ValueError(
                "a quarantine is written as one more partition, so the table must be partitioned"
            )


class Store:
    """The tables under one root folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_default_settings(spark)
        self.root = str(HadoopPath(spark, root))
        self._journal = self.path("_journal")
        self._history = CommitLog(spark, self.locate(_COMMIT_LOG))
        self._created = 0
        self._databases: set[str] = set()
        self._added_at: dict[DataFolder, int] = {}
        self._written_here: set[DataFolder] = set()
        self._shown: dict[str, dict[Table, list[DataFolder]]] = {}

        entry_names = self._journal.names()
        for name in entry_names[
            max(
                len(entry_names) // LOG_COMPACTION_INTERVAL * LOG_COMPACTION_INTERVAL
                - 1,
                0,
            ) :
        ]:
            entry = json.loads((self._journal / name).read_text())
            if snapshot := entry.pop("summary", None):
                self._created = snapshot["created"]
                self._databases = set(snapshot["databases"])
                self._added_at = {
                    DataFolder(**folder): number for folder, number in snapshot["live"]
                }
            # Legacy journals list the earlier commits instead. The next compaction moves them to the history table.
            for commit_entry in [*entry.pop("earlier", []), entry]:
                self._apply(_parse_commit(commit_entry))

    def steps(self, kind: str) -> list[Commit]:
        """Return the commits of a kind since the tables were last created, oldest first."""
        return self._history.find(kind, self._created)

    def finished(self, kind: str, key: object) -> Commit | None:
        return next(iter(self._history.find(kind, self._created, str(key))), None)

    def parts(
        self,
        table: Table | None = None,
        partition_filter: Callable[[str], bool] | None = None,
        after: int = 0,
        until: float = float("inf"),
    ) -> list[DataFolder]:
        """Return the live folders added by commits in (``after``, ``until``] that may match ``partition_filter``."""
        return [
            folder
            for folder, commit_number in self._added_at.items()
            if after < commit_number <= until
            and (table is None or folder.table == table.name)
            and (
                partition_filter is None
                or folder.partition is None
                or partition_filter(folder.partition)
            )
        ]

    def read(
        self, table: Table, folders: Sequence[DataFolder] | None = None
    ) -> DataFrame:
        """Read the table from the given folders, or from all its live folders by default."""
        paths = [
            escape_glob(self.locate(folder.path))
            for folder in (self.parts(table) if folders is None else folders)
        ]
        if not paths:
            return empty_df(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def commit(
        self,
        kind: str,
        key: object = "",
        writes: Sequence[Write] = (),
        link: Iterable[DataFolder] = (),
        release: Iterable[DataFolder] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Run the writes in parallel, then atomically publish them, add ``link`` folders and drop ``release`` ones."""
        added, metrics_by_table = list(link), {}
        for write, (folders, metrics) in zip(
            writes, run_in_parallel(self.spark, self._write, writes)
        ):
            added += folders
            metrics_by_table[write.table.name] = metrics
        commit = Commit(
            self._history.next_number(),
            kind,
            str(key),
            added,
            list(release),
            metrics_by_table,
            dict(notes or {}),
        )
        snapshot = None if commit.number % LOG_COMPACTION_INTERVAL else self._sum_up()
        # Fails if a concurrent writer has used this commit number since the journal was read.
        (self._journal / f"{commit.number:08d}.json").publish_text(
            json.dumps({**asdict(commit), "summary": snapshot})
        )
        if snapshot:
            self._history = CommitLog(self.spark, self.locate(_COMMIT_LOG))
        self._apply(commit)
        self.update_catalog()
        return commit

    def databases(self) -> set[str]:
        """Return the catalog databases in which the warehouse is published."""
        return set(self._databases)

    def update_catalog(self) -> None:
        """Point the published catalog views at the live folders. Called after every commit."""
        for database in self.databases():
            registered, live = self._shown.get(database, {}), {
                table: self.parts(table) for table in WAREHOUSE_TABLES
            }
            views.create_database(self.spark, database, self.locate("_catalog"))
            changed = [
                (table, self._patterns(folders))
                for table, folders in live.items()
                if registered.get(table) != folders
            ]
            views.register_views(
                self.spark, database, changed, [] if registered else DIMENSIONS
            )
            self._shown[database] = live

    def replace(self, write: Write) -> DataFrame:
        """Replace the contents of the table and its quarantine, then read the table back."""
        old_folders = [
            folder
            for table in (write.table, write.quarantine)
            if table
            for folder in self.parts(table)
        ]
        self.commit("replace", write.table.name, [write], release=old_folders)
        return self.read(write.table)

    def remove_released(self, commit: Commit) -> list[DataFolder]:
        """Delete the commit's released folders that this run wrote, and return the rest, which stay on disk."""
        for folder in self._written_here.intersection(commit.released):
            self.path(folder.path).remove()
        return [
            folder for folder in commit.released if folder not in self._written_here
        ]

    def unused_folders(self) -> list[str]:
        """List the table folders under the root that were released or never committed, for the owner to delete."""
        # A job may have failed between its last commit and the catalog update.
        self.update_catalog()
        live_paths, unused_paths = {folder.path for folder in self.parts()}, []
        for table_name in sorted(self._history.written_tables()):
            for batch_path in (
                f"{table_name}/{batch}"
                for batch in self.path(table_name).names()
                if batch.startswith("batch=")
            ):
                if batch_path not in live_paths:
                    child_paths = {
                        f"{batch_path}/{name}" for name in self.path(batch_path).names()
                    }
                    unused_paths += (
                        sorted(child_paths - live_paths)
                        if child_paths & live_paths
                        else [batch_path]
                    )
        return [self.locate(path) for path in unused_paths]

    def locate(self, path: str) -> str:
        """Resolve a journal path to a full URI. The store's own paths are relative so that it can be relocated."""
        return path if urlsplit(path).scheme else f"{self.root}/{path}"

    def path(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark, self.locate(path))

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Recreating the tables changes it, so the stream starts over."""
        return self.locate(f"_streams/{self._created}/{stream_name}")

    def _apply(self, commit: Commit) -> None:
        self._history.recent.append(commit)
        if commit.kind == "create":
            self._created = commit.number
        elif commit.kind == PUBLISH:
            self._databases.add(commit.key)
        for folder in commit.released:
            self._added_at.pop(folder, None)
        self._added_at.update(dict.fromkeys(commit.added, commit.number))

    def _sum_up(self) -> dict[str, Any]:
        """Append the recent commits to the history table and return a snapshot for opening the store without them."""
        self._history.write_recent()
        live_folders = [
            (asdict(folder), number) for folder, number in self._added_at.items()
        ]
        return {
            "created": self._created,
            "databases": sorted(self._databases),
            "live": live_folders,
        }

    def _patterns(self, folders: Sequence[DataFolder]) -> list[str]:
        """Return glob patterns for the folders: one per external folder, and one for all store-managed folders."""
        external_patterns = [
            escape_glob(folder.path)
            for folder in folders
            if urlsplit(folder.path).scheme
        ]
        managed_paths = ",".join(
            folder.path for folder in folders if not urlsplit(folder.path).scheme
        )
        return (
            [*external_patterns, f"{escape_glob(self.root)}/{{{managed_paths}}}"]
            if managed_paths
            else external_patterns
        )

    def _write(self, write: Write) -> tuple[list[DataFolder], dict[str, int]]:
        table, observation = write.table, Observation()
        batch_path = new_folder_path(table.name)
        partition_cols = [table.partitioning.name] if table.partitioning else []
        is_valid = F.isnull("reason") if write.quarantine else F.lit(True)
        metrics = {
            "stored": F.count_if(is_valid),
            "quarantined": F.count_if(~is_valid),
            **write.tallies,
        }

        df = _repartition_for_write(write).observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        if table.distributed_by:
            df = df.select(
                *_null_checked_columns(write), *partition_cols, BUCKET_COLUMN
            )
            df = df.sortWithinPartitions(
                *partition_cols, BUCKET_COLUMN, table.distributed_by
            )
        else:
            df = df.select(*_null_checked_columns(write), *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(self.locate(batch_path))

        folders = (
            self._partitions(write, batch_path)
            if partition_cols
            else [DataFolder(table.name, batch_path)]
        )
        self._written_here.update(folders)
        return folders, observation.get

    def _partitions(self, write: Write, batch_path: str) -> list[DataFolder]:
        folders = []
        for name in self.path(batch_path).names():
            partition_value = name.partition("=")[2]
            if partition_value.startswith(_QUARANTINED):
                folders.append(
                    DataFolder(
                        write.quarantine.name,
                        f"{batch_path}/{name}",
                        partition_value.partition("_")[2] or None,
                    )
                )
            else:
                folders.append(
                    DataFolder(
                        write.table.name, f"{batch_path}/{name}", partition_value
                    )
                )
        return folders


def new_folder_path(name: str) -> str:
    """Return a unique store-relative path for a table's or a model's files."""
    return f"{name}/batch={uuid4().hex}"


def empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's columns that the optimizer knows to be empty."""
    null_exprs = [
        f"cast(null as {data_type.simpleString()}) as {name}"
        for name, data_type in table.types.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter(F.lit(False))


def _repartition_for_write(write: Write) -> DataFrame:
    """Add the partition and bucket columns, and rebalance on them to co-locate rows that belong in one file."""
    table = write.table
    df = write.rows
    rebalance_cols = []
    if table.partitioning:
        partition_value = F.expr(table.partitioning.expression).cast("string")
        if write.quarantine:
            quarantine_value = F.concat_ws(
                "_",
                F.lit(_QUARANTINED),
                partition_value if write.quarantine.partitioning else F.lit(None),
            )
            partition_value = F.when(F.isnull("reason"), partition_value).otherwise(
                quarantine_value
            )
        df = df.withColumn(table.partitioning.name, partition_value)
        rebalance_cols.append(table.partitioning.name)
    if table.distributed_by:
        df = df.withColumn(
            BUCKET_COLUMN,
            F.pmod(F.hash(table.distributed_by), F.lit(DISTRIBUTION_BUCKETS)),
        )
        rebalance_cols.append(BUCKET_COLUMN)
    return (
        df.hint("rebalance", *rebalance_cols)
        if rebalance_cols and write.redistribute
        else df
    )


def _null_checked_columns(write: Write) -> list[Column]:
    """Return the output columns, enforcing NOT NULL on non-quarantined rows because Parquet would accept nulls."""
    table = write.table
    is_valid_sql = "reason is null" if write.quarantine else "true"
    column_exprs = [
        (
            name
            if table.nullable
            else f"if({name} is null and {is_valid_sql}, raise_error('null in {table.name}.{name}'), {name}) {name}"
        )
        for name in table.columns
    ]
    if write.quarantine:
        quarantine_only_cols = [
            name for name in write.quarantine.columns if name not in table.types
        ]
        column_exprs += [
            f"if({is_valid_sql}, null, {name}) {name}" for name in quarantine_only_cols
        ]
    return [F.expr(expr) for expr in column_exprs]


def _parse_commit(entry: dict[str, Any]) -> Commit:
    folders_by_action = {
        action: [DataFolder(**folder) for folder in entry[action]]
        for action in ("added", "released")
    }
    return Commit(**{**entry, **folders_by_action})
