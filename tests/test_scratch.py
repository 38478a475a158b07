"""Tests that scratch folders are deleted as soon as they are no longer needed, but not before."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nightledger.plans import warehouse
from nightledger.plans.merging import merge_staging
from nightledger.schemas import CARDS, FACTS
from nightledger.session import run_in_parallel
from nightledger.sources.exports import Export
from nightledger.sources.scratch import materialize, materialize_result, scratch_scope
from nightledger.streaming.batches import append_to_table
from tests.building import parse_timestamp, card, create_dataframe, staged
from tests.comparing import collect_row_counts


def test_materialize_result_deletes_intermediate_folders(spark, scratch_in_use):
    def job():
        first_df, second_df = run_in_parallel(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
        return first_df.union(materialize_result(spark, lambda: materialize(second_df)))

    assert materialize_result(spark, job).count() == 5
    assert len(scratch_in_use()) == 1


def test_failed_scope_deletes_only_its_own_folders(spark, scratch_in_use):
    existing_df = materialize(spark.range(2))
    with pytest.raises(
        ZeroDivisionError
    ), scratch_scope(), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(materialize, spark.range(3)).result()
        materialize(spark.range(4))
        raise ZeroDivisionError
    assert len(scratch_in_use()) == 2
    assert (existing_df.count(), other_thread_df.count()) == (2, 3)


def test_merge_cleans_up_scratch_folders(spark, store, scratch_in_use):
    rows_by_table = {
        CARDS.history: [card()],
        CARDS.staging: [
            staged(card(account="new", start=parse_timestamp("05-03 03:00")))
        ],
    }
    warehouse.create(
        store,
        {
            table: create_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    merge_staging(store, "night")
    assert scratch_in_use() == []
    assert store.read(CARDS.history).count() == 2


def test_stream_cleans_up_scratch_folders(spark, store, awkward_export, scratch_in_use):
    export = Export(spark, awkward_export)
    append_to_table(export.stream(FACTS), store, FACTS, materialize)
    assert scratch_in_use() == []
    assert collect_row_counts(store.read(FACTS)) == collect_row_counts(
        export.read(FACTS)
    )
