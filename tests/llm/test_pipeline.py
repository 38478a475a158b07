"""End-to-end tests for the corpus pipeline. The corpus, its insults and the benchmark are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from nightledger.sources.scratch import materialize
from tests.comparing import collect_row_counts
from tests.llm.corpora import generate_vocabulary, add_conflicting_columns

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, folder, **rows_by_table):
    for table_name, schema in TABLE_SCHEMAS.items():
        df = add_conflicting_columns(
            spark.createDataFrame(rows_by_table.get(table_name, []), schema)
        )
        df.write.parquet(str(folder / f"{table_name}.parquet"))
    return str(folder)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rng = Random(0)
    vocabulary = generate_vocabulary(500)
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randint(80, 160)))
        for doc_id in range(240)
    }
    benchmark_text = " ".join(rng.choices(vocabulary, k=30))
    toxic_ids = range(200, 240)
    duplicate_ids = range(300, 310)
    contaminated_ids = range(20, 25)
    texts |= {doc_id: f"{texts[doc_id]} nitwit" for doc_id in toxic_ids}
    texts |= {
        doc_id: texts[doc_id - 300] + " more" * (doc_id % 2) for doc_id in duplicate_ids
    }
    texts |= {
        doc_id: f"{texts[doc_id]} {' '.join(benchmark_text.split()[doc_id - 20 :][:10])}"
        for doc_id in contaminated_ids
    }
    texts |= {400: None, 401: "", None: "no id"}
    rows = [
        (doc_id, text, None, ["web", "web", "books", None][(doc_id or 0) % 4])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100, 230)]
    folder = write_tables(
        spark,
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_dfs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])

    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    assert id_counts[0] - id_counts[1] == Counter(toxic_ids)
    assert id_counts[1] - id_counts[2] == Counter([*duplicate_ids, 0, 1, 2])
    assert id_counts[2] - id_counts[3] == Counter(contaminated_ids)
    assert id_counts[4].keys() < id_counts[3].keys() and set(id_counts[4].values()) == {
        1,
        2,
        3,
    }
    assert id_counts[5] == id_counts[4]
    assert collect_row_counts(corpus_pipeline.run(spark, folder)) == collect_row_counts(
        stage_dfs[-1]
    )


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []


def test_rerun_incrementally_updates_stored_shard_map(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("all", lambda _, docs, __: docs), corpus_pipeline.STAGES[-1]],
    )
    folder = write_tables(
        spark,
        tmp_path,
        documents=[(doc_id, f"text {doc_id}", None, None) for doc_id in range(600)],
    )

    def run_with_shards(num_shards):
        options = [
            "--shards",
            str(num_shards),
            "--work",
            f"{folder}/work",
            "--shard-maps",
            f"{folder}/maps",
        ]
        corpus_pipeline.main([folder, f"{folder}/{num_shards}", *options])
        return dict(
            spark.read.parquet(f"{folder}/{num_shards}")
            .select("doc_id", "shard")
            .collect()
        )

    before = run_with_shards(2)
    after = run_with_shards(3)
    assert len(before) == len(after) == 600
    assert {after[doc_id] for doc_id in before if after[doc_id] != before[doc_id]} == {
        2
    }
    with pytest.raises(SystemExit):
        run_with_shards(3)
