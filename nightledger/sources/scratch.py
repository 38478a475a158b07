"""Scratch space that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.sources.files import HadoopPath, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[HadoopPath]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the innermost ``scratch_scope``, or else the application, exits."""
    folder = HadoopPath(
        spark, f"{_shared_root(spark)}/nightledger-{label}-{uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit. DataFrames that read them must not outlive it.

    Concurrent jobs in other threads keep their folders, unless the block started them with ``run_in_parallel``.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and gives Spark accurate
    size statistics for deciding whether to broadcast it.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame that ``job`` returns, then delete the job's intermediate scratch folders."""
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    with scratch_scope():
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(escape_glob(path))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, collected during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of at a later garbage collection.

    Intended for phases that ``materialize`` their results. Shuffle output that is needed again is recomputed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lineage is preserved in case an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
