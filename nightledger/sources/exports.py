"""A read-only folder of exported tables, each stored as a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import Table
from nightledger.session import apply_default_settings
from nightledger.sources.files import (
    HadoopPath,
    file_stream_reader,
    escape_glob,
    require_streamable,
)


@dataclass(frozen=True)
class Export:
    """Reads exported tables with their declared schemas, so opening one does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_default_settings(self.spark)

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(escape_glob(self.path(table)))
            .select(*table.columns)
        )

    def stream(
        self, table: Table, max_bytes_per_trigger: int = 256 * 2**30
    ) -> DataFrame:
        """Stream the table's files in arbitrary order. Paths of a multi-file table must not contain glob characters."""
        table_path = HadoopPath(self.spark, self.path(table))
        if len(table_path.names()) > 1:
            require_streamable(table_path)
        # The file stream source rejects a single file unless it is matched by a glob pattern.
        pattern = f"{escape_glob(str(self.folder))}/{{{table.name}.parquet}}"
        reader = (
            file_stream_reader(self.spark)
            .schema(table.schema)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
        )
        return reader.parquet(pattern).select(*table.columns)

    @property
    def histories(self) -> DimensionHistories:
        return DimensionHistories(lambda dimension: self.read(dimension.history))
