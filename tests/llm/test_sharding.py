from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest

from nightledger.llm import queries
from nightledger.llm.sharding import ShardMapStore, assign_shards, write_shards
from tests.comparing import collect_row_counts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    documents,
    add_conflicting_columns,
)


@pytest.fixture
def maps(spark, tmp_path):
    return ShardMapStore(spark, str(tmp_path / "maps"))


def generate_variable_length_texts(count):
    rng = Random(0)
    return [f"{i} " + "é" * int(rng.lognormvariate(4, 1)) for i in range(count)]


def assert_balanced_and_contiguous(rows, num_shards, position_col="position"):
    bytes_by_shard = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        bytes_by_shard[row.shard] += len(row.text.encode()) + 1
        positions_by_shard[row.shard].append(row[position_col])
    assert sorted(bytes_by_shard) == list(range(num_shards))
    assert max(bytes_by_shard.values()) <= 1.01 * min(bytes_by_shard.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_adding_a_shard_minimises_data_movement(spark, maps):
    df = documents(spark, generate_variable_length_texts(5000))
    old_map = maps.rebalance(df, 8)
    new_map = maps.rebalance(df, 9)
    before, after = (
        assign_shards(df, shard_map).orderBy("doc_id").collect()
        for shard_map in (old_map, new_map)
    )
    assert_balanced_and_contiguous(before, 8)
    assert_balanced_and_contiguous(after, 9)

    moved_rows = [new for old, new in zip(before, after) if old.shard != new.shard]
    assert {row.virtual_slot for row in moved_rows} == set(new_map.moved_slots(old_map))
    assert sum(len(row.text) for row in moved_rows) <= 1.05 / 9 * sum(
        len(row.text) for row in after
    )
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]


def test_store_retains_all_shard_map_versions(spark, maps):
    df = documents(spark, generate_variable_length_texts(2000))
    shard_maps = [maps.rebalance(df, num_shards) for num_shards in (8, 3)]
    assert maps.rebalance(df, 3) == shard_maps[1]
    assert [maps.read(version) for version in maps.versions()] == shard_maps
    assert_balanced_and_contiguous(assign_shards(df, maps.latest()).collect(), 3)


def test_duplicates_are_colocated_unless_they_would_overload_a_shard(spark, maps):
    df = documents(
        spark,
        generate_variable_length_texts(2000) + ["few"] * 40 + ["many " * 40] * 1000,
    )
    rows = assign_shards(df, maps.rebalance(df, 8)).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert [
        len({row.shard for row in rows if row.text.startswith(prefix)})
        for prefix in ("few", "many")
    ] == [1, 8]


def test_positions_are_independent_of_partitioning(spark, maps, settings):
    df = documents(spark, generate_variable_length_texts(1000))
    shard_map = maps.rebalance(df, 4)
    baseline = collect_row_counts(assign_shards(df, shard_map))
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_row_counts(assign_shards(df.repartition(7), shard_map)) == baseline
        )


def test_write_shards_preserves_edge_case_rows(spark, maps, tmp_path):
    rows = [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"), (4, "long " * 400_000)]
    df = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    write_shards(assign_shards(df, maps.rebalance(df, 8)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(
        written_df.drop("shard", "position", "virtual_slot")
    ) == collect_row_counts(df.drop("shard", "position"))
    assert written_df.select("shard", "position").distinct().count() == len(rows)


def test_empty_table_produces_uniform_shard_map(spark, maps):
    shard_map = maps.rebalance(documents(spark, []), 8)
    assert set(Counter(shard_map.owners).values()) == {512}
    assert assign_shards(documents(spark, []), shard_map).collect() == []


def test_shard_assignment_query_balances_bytes_without_python_udfs(
    spark, sample_export
):
    assigned_df = queries.shard_assignment(spark, sample_export)
    assert_native_plan(assigned_df)
    rows = assigned_df.join(
        queries.read_table(spark, sample_export, "documents"), "doc_id", "right"
    ).collect()
    assert_balanced_and_contiguous(rows, 8, "slot")
    assert all(
        (row.size, row.text_crc32)
        == (len(row.text.encode()) + 1, crc32(row.text.encode()))
        for row in rows
    )
