"""Shared query helpers: default dates and scratch warehouses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.plans import warehouse
from nightledger.schemas import DATA_TABLES, DROP_ROWS, Table
from nightledger.sources.exports import Export
from nightledger.sources.landing import ParquetLanding
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.store import Store

# Date of the last file drop loaded into an export, assumed unless the caller overrides it.
EXPORT_DATE = date(2020, 5, 2)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def create_scratch_warehouse(
    export: Export,
    tables: Iterable[Table] = DATA_TABLES,
    last_loaded: date | None = None,
) -> Store:
    """Create a scratch warehouse backed by the export's tables, without copying or modifying them."""
    store = create_scratch_store(export.spark)
    warehouse.create_from_external(store, export, last_loaded, tables)
    return store


def create_scratch_landing(export: Export) -> ParquetLanding:
    """Create a scratch landing folder containing the export's delivered rows as files."""
    landing = ParquetLanding(
        export.spark, create_scratch_folder(export.spark, "landing")
    )
    landing.deliver(export.read(DROP_ROWS))
    return landing


def records_to_df(
    spark: SparkSession, records: Sequence[NamedTuple], schema_ddl: str
) -> DataFrame:
    """Convert a small sequence of named tuples to a DataFrame, keeping only the fields in ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [record._asdict() for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
