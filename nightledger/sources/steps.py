"""A store's commit log: recent commits are held in memory, older ones in an append-only Parquet table."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.files import escape_glob

# Metrics (``tallies``) and metadata (``notes``) vary by commit kind, so they are stored as JSON.
_SCHEMA = "number long, kind string, key string, tallies string, notes string"


@dataclass(frozen=True)
class DataFolder:
    """A table's data folder, resolved by ``Store.locate``. Without a ``partition`` it may hold any partition."""

    table: str
    path: str
    partition: str | None = None


@dataclass(frozen=True)
class Commit:
    """A completed unit of work, with its per-table metrics and, until log compaction, the folders it changed."""

    number: int
    kind: str
    key: str
    added: list[DataFolder]
    released: list[DataFolder]
    tallies: dict[str, dict[str, Any]]
    notes: dict[str, Any]


class CommitLog:
    """Holds the ``recent`` commits in memory and queries older ones from ``folder`` with Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.recent: list[Commit] = []

    def next_number(self) -> int:
        return self.recent[-1].number + 1 if self.recent else 1

    def find(self, kind: str, min_number: int, key: str | None = None) -> list[Commit]:
        """Return the commits of a kind from ``min_number`` onward, oldest first, optionally filtered by ``key``."""
        commits_by_number = {
            commit.number: commit
            for commit in self.recent
            if commit.kind == kind
            and commit.number >= min_number
            and key in (None, commit.key)
        }
        if self._has_stored(min_number):
            commits_df = self._stored.filter(
                (F.col("kind") == kind) & (F.col("number") >= min_number)
            )
            for row in (
                commits_df if key is None else commits_df.filter(F.col("key") == key)
            ).collect():
                commits_by_number[row.number] = Commit(
                    row.number,
                    kind,
                    row.key,
                    [],
                    [],
                    *map(json.loads, (row.tallies, row.notes)),
                )
        return [commits_by_number[number] for number in sorted(commits_by_number)]

    def written_tables(self) -> set[str]:
        """Return the names of the tables written by any commit."""
        table_names = {name for commit in self.recent for name in commit.tallies}
        if self._has_stored():
            table_names_df = self._stored.select(
                F.explode(F.json_object_keys("tallies"))
            ).distinct()
            table_names.update(name for (name,) in table_names_df.collect())
        return table_names

    def write_recent(self) -> None:
        """Append the recent commits to the table. Duplicates from a retry after a crash are deduplicated on read."""
        records = [
            {"number": commit.number, "kind": commit.kind, "key": commit.key}
            | {"tallies": json.dumps(commit.tallies), "notes": json.dumps(commit.notes)}
            for commit in self.recent
        ]
        # Use a JSON literal, since ``createDataFrame`` would run Python on the executors.
        exploded_records = F.inline(
            F.from_json(F.lit(json.dumps(records)), f"array<struct<{_SCHEMA}>>")
        )
        self._spark.range(1, numPartitions=1).select(exploded_records).write.parquet(
            f"{self._folder}/batch={uuid4().hex}"
        )

    def _has_stored(self, min_number: int = 1) -> bool:
        return bool(self.recent) and self.recent[0].number > max(min_number, 1)

    @cached_property
    def _stored(self) -> DataFrame:
        commits_df = self._spark.read.schema(_SCHEMA).parquet(
            escape_glob(self._folder), recursiveFileLookup=True
        )
        return commits_df.filter(F.col("number") < self.recent[0].number)
