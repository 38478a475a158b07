"""Publish a warehouse to the Spark catalog so that analysts can query its current state in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.joins import union_all
from nightledger.operators.versions import is_open
from nightledger.session import run_in_parallel
from nightledger.sources.store import PUBLISH, Store
from nightledger.sources.views import KIND_PROPERTY, OBJECT_NAMES, quote_identifier

# The timestamp column of each table type.
_TIME_COLUMNS = ("start_dt", "trans_date", "fraud_dt")


def publish(store: Store, database: str) -> None:
    """Register the ten tables and the four change views in a database as read-only views.

    The store records the database, and every later commit of any job refreshes it.
    """
    catalog = store.spark.catalog
    for name in (quote_identifier(database, name) for name in OBJECT_NAMES):
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "VIEW":
            raise ValueError(
                f"{name} is a table of its own; publishing never drops one"
            )
    if database not in store.databases():
        store.commit(PUBLISH, database)
    store.update_catalog()


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Query each published object through the catalog and return its kind, columns, row counts and time range."""

    def describe_object(name: str) -> DataFrame:
        df = spark.table(quote_identifier(database, name))
        (kind_property,) = spark.sql(
            f"show tblproperties {quote_identifier(database, name)} ('{KIND_PROPERTY}')"
        ).collect()
        (time_column,) = set(_TIME_COLUMNS).intersection(df.columns)
        return df.agg(
            F.lit(name).alias("object_name"),
            F.lit(kind_property.value).alias("kind"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            (
                F.count_if(is_open())
                if "end_dt" in df.columns
                else F.lit(None).cast("long")
            ).alias("open_rows"),
            F.min(time_column).alias("earliest_dt"),
            F.max(time_column).alias("latest_dt"),
        )

    return union_all(run_in_parallel(spark, describe_object, OBJECT_NAMES))
