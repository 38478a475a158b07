"""Run named pipeline stages over a corpus, each reading the materialized output of the previous stage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.queries import read_table
from nightledger.sources.files import HadoopPath, escape_glob
from nightledger.sources.scratch import materialize_result, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Apply the stages to ``documents`` in ``data_dir``. A stage's input and scratch space are freed when it ends."""
    if not stages:
        return read_table(spark, data_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    return materialize_result(
        spark,
        lambda: last_stage(
            spark, run_stages(spark, upstream_stages, data_dir), data_dir
        ),
    )


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Like ``run_stages``, but checkpoint each stage's output in ``work_dir`` and skip completed stages.

    A stage is complete once its manifest ``<name>.json`` exists, recording its output folder and row
    count. Partial output from an interrupted stage is therefore never read, and no data has to be renamed.
    A work directory is tied to one input and one stage order; changes to the input files are not detected.
    """
    work_path = HadoopPath(spark, work_dir)
    docs = read_table(spark, data_dir, "documents")
    lineage = [str(HadoopPath(spark, data_dir))]
    for name, stage in stages:
        manifest_path = work_path / f"{name}.json"
        if not manifest_path.exists():
            output_folder = f"{name}-{uuid4().hex}"
            observation = Observation()
            with scratch_scope():
                result = stage(spark, docs, data_dir).observe(
                    observation, F.count("*").alias("rows")
                )
                result.write.parquet(str(work_path / output_folder))
            manifest_path.publish_text(
                json.dumps(
                    {"made_from": lineage, "folder": output_folder, **observation.get}
                )
            )
        manifest = json.loads(manifest_path.read_text())
        if manifest["made_from"] != lineage:
            raise ValueError(
                f"{manifest_path} was made from {manifest['made_from']}, not from {lineage}"
            )
        docs = spark.read.parquet(escape_glob(str(work_path / manifest["folder"])))
        lineage.append(manifest["folder"])
    return docs
