"""Queries for the end-to-end nightly run and for warehouse setup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.joins import union_all
from nightledger.plans import (
    catalog,
    fact_upkeep,
    merging,
    nightly,
    reporting,
    warehouse,
)
from nightledger.plans.loading import load_files, scheduled_run_time
from nightledger.queries.common import (
    EXPORT_DATE,
    create_scratch_landing,
    create_scratch_store,
    create_scratch_warehouse,
)
from nightledger.schemas import DATA_TABLES
from nightledger.sources.exports import Export
from nightledger.sources.scratch import materialize
from nightledger.sources.store import Store


def daily_run(
    spark: SparkSession, data_dir: str, last_loaded: date = EXPORT_DATE
) -> DataFrame:
    """Load the next day's drop, merge the history tables and return that day's fraud report."""
    export = Export(spark, data_dir)
    drop_date = last_loaded + timedelta(days=1)
    store = create_scratch_warehouse(export, last_loaded=last_loaded)
    return nightly.run_day(
        store,
        create_scratch_landing(export),
        drop_date,
        scheduled_run_time(drop_date),
        allow_empty=True,
    )


def catch_up_runs(
    spark: SparkSession, data_dir: str, last_loaded: date = EXPORT_DATE
) -> DataFrame:
    """Process all pending drops in date order and return their reports, each row with its run date."""
    export = Export(spark, data_dir)
    store = create_scratch_warehouse(export, last_loaded=last_loaded)
    nightly.catch_up(store, create_scratch_landing(export))
    return reporting.read_all_reports(store)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Resume a run that was interrupted after the load step, and return its report."""
    store = create_scratch_warehouse(Export(spark, data_dir), last_loaded=run_date)
    return nightly.finish_day(store, run_date, scheduled_run_time(run_date))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ten tables and four change views, load the export, and list the resulting catalog objects."""
    export = Export(spark, data_dir)
    store = create_scratch_store(spark)
    with _published_database(store, export) as database:
        catalog_df = catalog.describe_catalog(spark, database)
        return materialize(
            catalog_df.select("object_name", "kind", "column_names", "row_count")
        )


def live_sql_catalog(
    spark: SparkSession, data_dir: str, last_loaded: date = EXPORT_DATE
) -> DataFrame:
    """Return statistics for the same catalog tables and views after creation, load, merge, report and retention."""
    export = Export(spark, data_dir)
    store = create_scratch_store(spark)
    drop_date = last_loaded + timedelta(days=1)
    landing = create_scratch_landing(export)
    run_time = scheduled_run_time(drop_date)
    commands = {
        "loaded": lambda stage_store: load_files(
            stage_store, landing, landing.drops().get(drop_date, []), run_time
        ),
        "merged": lambda stage_store: merging.merge_staging(stage_store, drop_date),
        "reported": lambda stage_store: reporting.write_report(
            stage_store, drop_date, run_time
        ),
        "pruned": lambda stage_store: fact_upkeep.drop_oldest_partitions(
            stage_store, 2
        ),
    }

    with _published_database(store, export) as database:

        def snapshot_catalog(stage: str) -> DataFrame:
            catalog_df = catalog.describe_catalog(spark, database).drop(
                "kind", "column_names"
            )
            return materialize(catalog_df.select(F.lit(stage).alias("stage"), "*"))

        snapshots = [snapshot_catalog("created")]
        for stage, command in commands.items():
            # Each command opens a new Store and is given no reference to the catalog.
            command(Store(spark, store.root))
            snapshots.append(snapshot_catalog(stage))
    return union_all(snapshots)


@contextmanager
def _published_database(store: Store, export: Export) -> Iterator[str]:
    """Create the warehouse from the export and publish it in a temporary database that is dropped on exit."""
    database = f"nightledger_{uuid4().hex}"
    warehouse.create(store, {table: export.read(table) for table in DATA_TABLES})
    try:
        catalog.publish(store, database)
        yield database
    finally:
        # A shared catalog would outlive the scratch folder that these tables point to.
        store.spark.sql(f"drop database if exists {database} cascade")
