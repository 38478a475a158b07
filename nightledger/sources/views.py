"""Register warehouse tables and change views in the SQL catalog.

Each table is published as a view over its data directories. Unlike a Parquet table in the catalog,
a view rejects inserts, so every row has passed the store's validation. A view is also updated in a
single statement, so queries never see a partial commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from nightledger.schemas import DIMENSIONS, WAREHOUSE_TABLES, Dimension, Table
from nightledger.session import run_in_parallel

# View property that distinguishes table views from change views.
KIND_PROPERTY = "nightledger.kind"


def change_view(dimension: Dimension) -> str:
    return f"{dimension.name}_update_view"


OBJECT_NAMES = (
    *(table.name for table in WAREHOUSE_TABLES),
    *map(change_view, DIMENSIONS),
)


def quote_identifier(*identifiers: str) -> str:
    return ".".join(
        "`" + identifier.replace("`", "``") + "`" for identifier in identifiers
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"create database if not exists {quote_identifier(database)} location '{escaped_location}'"
    )


def register_views(
    spark: SparkSession,
    database: str,
    tables: Sequence[tuple[Table, Sequence[str]]],
    dimensions: Sequence[Dimension],
) -> None:
    """Register each table as a view over the Parquet files matching its glob patterns, then the change views."""
    run_in_parallel(
        spark,
        lambda table_and_patterns: _register_table_view(
            spark, database, *table_and_patterns
        ),
        tables,
    )
    run_in_parallel(
        spark,
        lambda dimension: _register_change_view(spark, database, dimension),
        dimensions,
    )


def _register_table_view(
    spark: SparkSession, database: str, table: Table, patterns: Sequence[str]
) -> None:
    null_columns = ", ".join(
        f"cast(null as {data_type.simpleString()}) as {name}"
        for name, data_type in table.types.items()
    )
    selects = (
        f"select {', '.join(table.columns)} from {quote_identifier('parquet', pattern)}"
        for pattern in patterns
    )
    _create_or_alter_view(
        spark,
        quote_identifier(database, table.name),
        "table",
        " union all ".join([f"select {null_columns} where false", *selects]),
    )


def _register_change_view(
    spark: SparkSession, database: str, dimension: Dimension
) -> None:
    """Register a view of the staging rows that the next merge would insert as new versions."""
    staging_table = quote_identifier(database, dimension.staging.name)
    history_table = quote_identifier(database, dimension.history.name)
    compared_columns = ", ".join(dimension.compared)
    # Without the join hint, every reader would broadcast the history table through its driver.
    query = (
        f"select /*+ shuffle_hash(seen) */ {', '.join(dimension.staging.columns)} from {staging_table} "
        f"left anti join (select distinct {compared_columns} from {history_table}) seen using ({compared_columns})"
    )
    _create_or_alter_view(
        spark, quote_identifier(database, change_view(dimension)), "view", query
    )


def _create_or_alter_view(
    spark: SparkSession, view_name: str, object_type: str, query: str
) -> None:
    # CREATE OR REPLACE would briefly drop the view.
    if spark.catalog.tableExists(view_name):
        spark.sql(f"alter view {view_name} as {query}")
    else:
        spark.sql(
            f"create view {view_name} tblproperties ('{KIND_PROPERTY}' = '{object_type}') as {query}"
        )
