"""Create a warehouse that is empty, seeded with existing rows, or backed by an export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.values import has_null
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import DATA_TABLES, Dimension, Table
from nightledger.sources.exports import Export
from nightledger.sources.files import HadoopPath
from nightledger.sources.store import DataFolder, Store, Write


def create(
    store: Store,
    initial_data: Mapping[Table, DataFrame] | None = None,
    last_loaded: date | None = None,
) -> None:
    """Drop and recreate all tables, seeding them with ``initial_data`` if given.

    ``last_loaded`` is the date of the latest file drop included in the initial data.
    """
    writes = [
        build_null_quarantine_write(table, df)
        for table, df in (initial_data or {}).items()
    ]
    store.commit("create", last_loaded or "", writes, release=store.parts())


def create_from_external(
    store: Store,
    export: Export,
    last_loaded: date | None = None,
    tables: Iterable[Table] = DATA_TABLES,
) -> None:
    """Recreate all tables like ``create``, but register the export's files in place as external data.

    Nothing is copied or validated, so the files must contain all of their table's columns and no nulls.
    """
    external_folders = [
        DataFolder(table.name, str(HadoopPath(store.spark, export.path(table))))
        for table in tables
    ]
    store.commit(
        "create", last_loaded or "", link=external_folders, release=store.parts()
    )


def get_external_folders(store: Store, table: Table) -> list[DataFolder]:
    """Return the table's external folders, which were registered in place and are therefore unpartitioned."""
    return [folder for folder in store.parts(table) if folder.partition is None]


def copy_in(store: Store) -> None:
    """Copy external files into managed partitions. The originals are unregistered but not deleted."""
    external_folders = {
        table: folders
        for table in DATA_TABLES
        if (folders := get_external_folders(store, table))
    }
    writes = [
        build_null_quarantine_write(table, store.read(table, folders))
        for table, folders in external_folders.items()
    ]
    store.commit(
        "copy_in",
        writes=writes,
        release=[folder for folders in external_folders.values() for folder in folders],
    )


def require_partitioned(store: Store, tables: Iterable[Table]) -> None:
    if unpartitioned_names := [
        table.name for table in tables if get_external_folders(store, table)
    ]:
        raise ValueError(
            f"adopted files are not partitioned; copy those of {', '.join(unpartitioned_names)} in first"
        )


def build_null_quarantine_write(table: Table, df: DataFrame) -> Write:
    """Build a write that quarantines rows containing nulls instead of failing on them."""
    reason = F.when(has_null(table.columns), "missing_value")
    return Write(table, df.withColumn("reason", reason), table.quarantine)


def get_open_folders(store: Store, dimension: Dimension) -> list[DataFolder]:
    return store.parts(dimension.history, lambda state: state == "open")


def read_open_histories(store: Store) -> DimensionHistories:
    """Read the histories for jobs that only need open rows. Closed partitions are pruned before file listing."""
    return DimensionHistories(
        lambda dimension: store.read(
            dimension.history, get_open_folders(store, dimension)
        )
    )
