import json
import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from nightledger.plans import catalog, fact_upkeep, loading, warehouse
from nightledger.plans.merging import merge_staging
from nightledger.schemas import CARDS, DROP_ROWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.files import HadoopPath
from nightledger.sources.landing import IngestBatch
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.store import (
    BUCKET_COLUMN,
    DISTRIBUTION_BUCKETS,
    PUBLISH,
    LOG_COMPACTION_INTERVAL,
    DataFolder,
    Store,
    Write,
)
from tests.building import (
    parse_timestamp,
    card,
    delivered,
    fact,
    create_dataframe,
    staged,
    write_export,
)
from tests.comparing import collect_row_counts
from tests.stopping import run_with_injected_failures

THREE_DAYS_OF_FACTS = [
    fact(f"05-0{day} 10:00", trans_id=f"t{day}") for day in (1, 2, 3)
]


def check_parts_exist(store, parts):
    return [store.path(part.path).exists() for part in parts]


def filled(store):
    store.replace(
        Write(FACTS, create_dataframe(store.spark, FACTS, THREE_DAYS_OF_FACTS))
    )
    return store.parts(FACTS)


def test_facts_are_partitioned_by_day_and_persist_after_reopen(spark, store):
    assert [part.partition for part in filled(store)] == [
        "2020-05-01",
        "2020-05-02",
        "2020-05-03",
    ]
    assert collect_row_counts(Store(spark, store.root).read(FACTS)) == Counter(
        THREE_DAYS_OF_FACTS
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    filled(store)
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "a [copy]"))
    )
    assert collect_row_counts(copied_store.read(FACTS)) == Counter(THREE_DAYS_OF_FACTS)
    assert not any(
        "/warehouse/" in path for path in copied_store.read(FACTS).inputFiles()
    )
    assert copied_store.unused_folders() == []


def test_not_null_violation_aborts_entire_commit(spark, store):
    filled(store)
    rows_by_table = {FACTS: THREE_DAYS_OF_FACTS, CARDS.history: [card(None)]}
    writes = [
        Write(table, create_dataframe(spark, table, rows))
        for table, rows in rows_by_table.items()
    ]
    with pytest.raises(Exception, match="null in dim_cards_hist.card_num"):
        store.commit("both", writes=writes)

    reopened_store = Store(spark, store.root)
    assert reopened_store.steps("both") == []
    assert collect_row_counts(reopened_store.read(FACTS)) == Counter(
        THREE_DAYS_OF_FACTS
    )
    assert (
        len(
            [
                folder
                for folder in reopened_store.unused_folders()
                if FACTS.name in folder
            ]
        )
        == 1
    )


def test_second_concurrent_writer_fails(spark, store):
    concurrent_store = Store(spark, store.root)
    store.commit("first")
    with pytest.raises(FileExistsError):
        concurrent_store.commit("second")


def test_recreating_warehouse_replaces_tables_without_deleting_files(spark, store):
    old_parts = filled(store)
    warehouse.create(
        store,
        {CARDS.history: create_dataframe(spark, CARDS.history, [card(), card(None)])},
    )
    assert store.read(FACTS).isEmpty() and store.steps("replace") == []
    assert collect_row_counts(store.read(CARDS.history)) == Counter([card()])
    assert collect_row_counts(store.read(CARDS.history.quarantine)) == Counter(
        [(*card(None), "missing_value")]
    )
    assert all(check_parts_exist(store, old_parts))


def test_create_from_external_is_repeatable_and_leaves_export_unchanged(
    spark, store, tmp_path
):
    updated_card = card(account="new", start=parse_timestamp("05-01 03:00"))
    folder = write_export(
        tmp_path / "export",
        {CARDS.history: [card()], CARDS.staging: [staged(updated_card)]},
    )
    original_files = {path: path.read_bytes() for path in Path(folder).iterdir()}
    for _ in range(2):
        warehouse.create_from_external(store, Export(spark, folder))
        merge_staging(store, "night", [CARDS])
        assert collect_row_counts(store.read(CARDS.history)) == Counter(
            [card(end=parse_timestamp("05-01 03:00")), updated_card]
        )
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == original_files


def test_load_day_range_quarantines_out_of_range_rows(spark, store):
    stored_df = fact_upkeep.load_day_range(
        store,
        create_dataframe(spark, FACTS, THREE_DAYS_OF_FACTS),
        date(2020, 5, 2),
        date(2020, 5, 2),
    )
    assert collect_row_counts(stored_df) == Counter([(*THREE_DAYS_OF_FACTS[1], "p1")])
    assert collect_row_counts(store.read(FACTS.quarantine)) == Counter(
        (*row, "no_partition") for row in THREE_DAYS_OF_FACTS[::2]
    )


def test_retention_deletes_folders_written_by_current_run(store):
    parts = filled(store)
    fact_upkeep.drop_oldest_partitions(store, 2)
    assert store.parts(FACTS) == parts[2:]
    assert check_parts_exist(store, parts) == [False, False, True]


def test_retention_only_marks_folders_from_earlier_runs_as_unused(spark, store):
    parts = filled(store)
    reopened_store = Store(spark, store.root)
    fact_upkeep.drop_oldest_partitions(reopened_store, 2)
    assert collect_row_counts(reopened_store.read(FACTS)) == Counter(
        THREE_DAYS_OF_FACTS[2:]
    )
    assert all(check_parts_exist(store, parts))
    assert reopened_store.unused_folders() == [
        store.locate(part.path) for part in parts[:2]
    ]


def test_upsert_moves_row_to_new_partition_without_rewriting_unaffected_partitions(
    spark, store
):
    parts = filled(store)
    corrections_df = create_dataframe(
        spark, DROP_ROWS, [delivered("05-02 11:00", "fix_09052020.xlsx", trans_id="t1")]
    )
    for _ in range(2):
        outcomes_df = fact_upkeep.upsert_deliveries(store, corrections_df).select(
            "trans_id", "outcome"
        )
        assert dict(outcomes_df.collect()) == {
            "t1": "replaced",
            "t2": "kept",
            "t3": "kept",
        }
        assert collect_row_counts(store.read(FACTS)) == Counter(
            [fact("05-02 11:00", trans_id="t1"), *THREE_DAYS_OF_FACTS[1:]]
        )
    assert sorted(part.partition for part in store.parts(FACTS)) == [
        "2020-05-02",
        "2020-05-03",
    ]
    assert parts[2] in store.parts(FACTS)


def test_catalog_stays_in_sync_with_commits_from_any_job(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [bank's] {folder}"))
    rows_by_table = {
        FACTS: THREE_DAYS_OF_FACTS,
        CARDS.history: [card()],
        CARDS.staging: [staged(card("new"))],
    }
    warehouse.create_from_external(
        store, Export(spark, write_export(tmp_path / "export", rows_by_table))
    )
    catalog.publish(store, "bank")
    assert collect_row_counts(spark.table("bank.cards_update_view")) == Counter(
        [staged(card("new"))]
    )
    assert collect_row_counts(spark.table("bank.fact_transactions")) == Counter(
        THREE_DAYS_OF_FACTS
    )

    warehouse.copy_in(Store(spark, store.root))
    merge_staging(Store(spark, store.root), "night", [CARDS])
    assert spark.table("bank.cards_update_view").isEmpty()

    # Simulate a job that crashes after committing but before updating the catalog.
    with patch.object(Store, "update_catalog"):
        fact_upkeep.drop_oldest_partitions(Store(spark, store.root), 1)
    for folder in Store(spark, store.root).unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert collect_row_counts(spark.table("bank.fact_transactions")) == Counter(
        THREE_DAYS_OF_FACTS[1:]
    )
    assert collect_row_counts(spark.table("bank.dim_cards_hist")) == Counter(
        [card(), card("new")]
    )


def test_catalog_rejects_inserts(spark, store):
    warehouse.create(
        store, {CARDS.staging: create_dataframe(spark, CARDS.staging, [staged(card())])}
    )
    catalog.publish(store, "guarded")
    for table, num_columns in {"stg_cards": 3, "dim_cards_hist": 4}.items():
        with pytest.raises(AnalysisException):
            spark.sql(
                f"insert into guarded.{table} values ({', '.join(['null'] * num_columns)})"
            )
    assert collect_row_counts(store.read(CARDS.staging)) == Counter([staged(card())])


def test_publish_does_not_drop_managed_table(spark, store):
    spark.sql("create database owned")
    spark.range(3).write.saveAsTable("owned.report")
    with pytest.raises(ValueError, match="a table of its own"):
        catalog.publish(store, "owned")
    assert spark.table("owned.report").count() == 3


@pytest.mark.parametrize("merge_small_buckets", [False, True])
@pytest.mark.parametrize("filled_by", ["creation", "nightly load"])
def test_table_is_bucketed_by_first_column(
    spark, store, settings, filled_by, merge_small_buckets
):
    rows = [
        delivered("05-03 10:00", card=f"c{i % 200}", account=f"a{i}")
        for i in range(600)
    ]
    rows = create_dataframe(spark, DROP_ROWS, rows).repartition(5)
    with settings(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(merge_small_buckets)}
    ):
        if filled_by == "creation":
            cards_df = rows.selectExpr(
                "card as card_num", "account as account_num", "trans_date as start_dt"
            )
            warehouse.create(store, {CARDS.staging: cards_df})
        else:
            loading.load(store, IngestBatch.of(rows))

    stored_df = store.read(CARDS.staging.annotated(**{BUCKET_COLUMN: IntegerType()}))
    assert (
        stored_df.filter(
            F.col(BUCKET_COLUMN) == F.pmod(F.hash("card_num"), DISTRIBUTION_BUCKETS)
        ).count()
        == 600
    )
    files = [
        pq.ParquetFile(path.removeprefix("file:")).read().to_pydict()
        for path in stored_df.inputFiles()
    ]
    assert (len(files) == 1) == merge_small_buckets
    assert sorted(
        bucket for file in files for bucket in set(file[BUCKET_COLUMN])
    ) == list(range(DISTRIBUTION_BUCKETS))
    assert all(
        (keys := list(zip(file[BUCKET_COLUMN], file["card_num"]))) == sorted(keys)
        for file in files
    )


def test_opening_store_reads_bounded_number_of_log_entries(spark, store):
    for number in range(1, 3 * LOG_COMPACTION_INTERVAL + 10):
        parts = [
            DataFolder(FACTS.name, f"folder-{folder_id}", "2020-05-01")
            for folder_id in (number, number // 2)
        ]
        store.commit("link", number, link=parts[:1], release=parts[1:])

    with patch.object(
        HadoopPath, "read_text", autospec=True, side_effect=HadoopPath.read_text
    ) as mock_read_text:
        reopened_store = Store(spark, store.root)
    assert mock_read_text.call_count == 10
    assert [commit.key for commit in reopened_store.steps("link")] == [
        commit.key for commit in store.steps("link")
    ]
    assert all(
        reopened_store.parts(after=number) == store.parts(after=number)
        for number in (0, 150, 195)
    )


def test_old_commits_remain_queryable_after_log_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [long] history"))
    filled(store)
    store.commit("create", release=store.parts())
    staging_commit = store.commit(
        "stage",
        writes=[
            Write(
                CARDS.staging, create_dataframe(spark, CARDS.staging, [staged(card())])
            )
        ],
    )
    with patch.object(Store, "update_catalog"):
        store.commit(PUBLISH, "bank")
        batch_commits = [
            store.commit("batch", key, notes={"rows": [key, None]})
            for key in range(3 * LOG_COMPACTION_INTERVAL)
        ]
        first_snapshot, third_snapshot = (
            store.path(f"_journal/{i * LOG_COMPACTION_INTERVAL:08d}.json").read_text()
            for i in (1, 3)
        )
        assert len(third_snapshot) < len(first_snapshot) + 10

        for opened_store in (store, Store(spark, store.root)):
            assert opened_store.steps("batch") == batch_commits
            assert (
                opened_store.finished("batch", 7),
                opened_store.finished("batch", -1),
            ) == (batch_commits[7], None)
            assert opened_store.finished("stage", "").tallies == staging_commit.tallies
            assert opened_store.steps(
                "replace"
            ) == [] and opened_store.checkpoint_folder("feed").endswith("/2/feed")
            assert (
                opened_store.databases() == {"bank"}
                and opened_store.parts() == staging_commit.added
            )
            assert [
                FACTS.name in folder for folder in opened_store.unused_folders()
            ] == [True]


def test_crash_during_log_compaction_does_not_lose_or_duplicate_commits(spark, store):
    def job():
        reopened_store = Store(spark, store.root)
        return reopened_store.finished("batch", "last") or reopened_store.commit(
            "batch", "last"
        )

    keys = [
        store.commit("batch", key).key for key in range(LOG_COMPACTION_INTERVAL - 1)
    ]
    assert run_with_injected_failures(job) == 2
    assert [commit.key for commit in Store(spark, store.root).steps("batch")] == [
        *keys,
        "last",
    ]


def test_legacy_log_with_inlined_earlier_commits_is_supported(spark, store):
    base_entry = {
        "kind": "batch",
        "key": "",
        "added": [],
        "released": [],
        "tallies": {},
        "notes": {},
    }
    entries = [
        {**base_entry, "number": number}
        for number in range(1, LOG_COMPACTION_INTERVAL + 1)
    ]
    entries[-1]["earlier"] = entries[:-1]
    for entry in entries:
        store.path(f"_journal/{entry['number']:08d}.json").create_text(
            json.dumps(entry)
        )
    reopened_store = Store(spark, store.root)
    for _ in range(LOG_COMPACTION_INTERVAL):
        reopened_store.commit("batch")
    assert [
        commit.number - 1 for commit in Store(spark, store.root).steps("batch")
    ] == list(range(2 * LOG_COMPACTION_INTERVAL))


def test_merge_without_changes_rewrites_no_files(spark, store):
    rows_by_table = {
        CARDS.history: [card()],
        CARDS.staging: [staged(card(start=parse_timestamp("05-03 03:00")))],
    }
    warehouse.create(
        store,
        {
            table: create_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    commit = merge_staging(store, "night")
    assert commit.added == commit.released == []
    assert merge_staging(store, "night") is None


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        create_scratch_folder(spark, "test")
        .removeprefix("file:")
        .startswith(checkpoint_dir.removeprefix("file:"))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
