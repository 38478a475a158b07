import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nightledger.llm.stages import resume_stages, run_stages
from nightledger.sources.scratch import materialize
from tests.comparing import collect_row_counts
from tests.llm.corpora import documents


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, ["a", None, "b"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def filled(_spark, docs, _folder):
    return materialize(docs).dropna()


def upper(_spark, docs, _folder):
    return materialize(docs).withColumn("text", F.upper("text"))


def failing(_spark, docs, _folder):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") == 2, F.raise_error("stopped")).otherwise("partial"),
    )


def test_only_final_result_remains_in_scratch_space(spark, folder, scratch_in_use):
    assert collect_row_counts(
        run_stages(spark, [("filled", filled), ("upper", upper)], folder)
    ) == {(0, "A"): 1, (2, "B"): 1}
    assert len(scratch_in_use()) == 1


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, scratch_in_use
):
    work_dir = tmp_path / "work [1]"
    with pytest.raises(PySparkException, match="stopped"):
        resume_stages(
            spark, [("filled", filled), ("upper", failing)], folder, str(work_dir)
        )
    resumed_df = resume_stages(
        spark, [("filled", failing), ("upper", upper)], folder, str(work_dir)
    )
    assert collect_row_counts(resumed_df) == {(0, "A"): 1, (2, "B"): 1}
    assert json.loads((work_dir / "upper.json").read_text())["rows"] == 2
    assert scratch_in_use() == []

    with pytest.raises(ValueError, match="was made from"):
        resume_stages(spark, [("upper", upper)], folder, str(work_dir))


def test_handles_empty_stage_output(spark, folder, tmp_path):
    stages = [
        ("none", lambda _spark, docs, _folder: docs.filter("false")),
        ("upper", upper),
    ]
    assert resume_stages(spark, stages, folder, str(tmp_path / "work")).collect() == []
