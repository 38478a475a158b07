"""Test operators on skewed tables where a third of the rows are exact duplicates, id included. The insult is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from nightledger.llm.line_chunks import remove_repeated_chunks
from nightledger.llm.mixing import apply_mix, plan_mix
from nightledger.llm.neighbours import build_index, search
from nightledger.llm.repeats import (
    assign_blocks,
    collapse_hot_duplicates,
    number_duplicates,
    explode_counts,
)
from nightledger.llm.sharding import ShardMapStore, assign_shards
from nightledger.llm.toxicity import TrainingConfig, fit_toxicity
from tests.comparing import collect_row_counts
from tests.llm.corpora import get_physical_plan

ROWS, REPEATS = 3000, 1000
ERROR_PAGE = "not\nfound"


@pytest.fixture(autouse=True)
def separate_partitions(settings):
    """Disable AQE coalescing, which would merge these small partitions into one and hide partitioning bugs."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def flooded(spark):
    is_unique = F.col("id") % 3 != 0
    text = F.when(is_unique, F.format_string("page\n%d", "id")).otherwise(ERROR_PAGE)
    return spark.range(ROWS, numPartitions=2).select(
        F.when(is_unique, F.col("id")).alias("doc_id"), text.alias("text")
    )


def test_duplicates_are_numbered_consecutively_and_spread_across_partitions(spark):
    counts = {"a": 1, "b": 2, "c": 3, None: 9, "d": 10, "e": 10_001}
    df = spark.createDataFrame(
        [(name,) for name in Counter(counts).elements()], "name string"
    )
    numbered_rows = (
        number_duplicates(df, "name")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in numbered_rows) == {
        (name, copy_index): 1 for name in counts for copy_index in range(counts[name])
    }
    assert (
        max(Counter(row.task for row in numbered_rows).values())
        < len(numbered_rows) / 4
    )


def test_block_assignment_is_balanced_and_independent_of_partitioning(flooded):
    row_counts = collect_row_counts(assign_blocks(flooded, "text", "block", 20))
    assert (
        max(Counter(block for *_, block in row_counts.elements()).values())
        < 1.3 * ROWS / 20
    )
    assert Counter(row[:2] for row in row_counts.elements()) == collect_row_counts(
        flooded
    )
    assert (
        collect_row_counts(assign_blocks(flooded.repartition(5), "text", "block", 20))
        == row_counts
    )


def test_collapse_and_explode_avoid_shuffle_without_hot_keys(flooded):
    plan = get_physical_plan(
        explode_counts(collapse_hot_duplicates(flooded.dropna(), "text"), "text")
    )
    assert not any(node in plan for node in ("Exchange", "Union"))


def test_clustering_links_every_pair_of_duplicates(flooded):
    expected = {(doc_id, 1, doc_id, 0): 1 for doc_id in range(ROWS) if doc_id % 3} | {
        (None, 1, None, REPEATS - 1): REPEATS
    }
    assert collect_row_counts(cluster_near_duplicates(flooded)) == expected


def test_deduplication_keeps_one_copy_with_all_columns(flooded):
    tagged_df = flooded.withColumn("tags", F.create_map(F.lit("lang"), F.lit("en")))
    deduplicated_df = drop_near_duplicates(tagged_df).select(
        "doc_id", "text", "tags.lang"
    )
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        flooded.distinct().withColumn("lang", F.lit("en"))
    )


def test_chunk_removal_gives_duplicate_rows_the_same_cleaned_text(spark, flooded):
    later_doc_df = spark.createDataFrame([(ROWS, ERROR_PAGE)], flooded.schema)
    cleaned_df = remove_repeated_chunks(flooded.union(later_doc_df)).select(
        "doc_id", "text"
    )
    assert collect_row_counts(cleaned_df) == collect_row_counts(flooded) + Counter(
        [(ROWS, "")]
    )


def test_duplicates_are_sampled_proportionally(flooded):
    docs_df = flooded.withColumn("source", F.lit("web"))
    sampled_counts = collect_row_counts(
        apply_mix(docs_df, plan_mix(docs_df, F.lit(1), budget_share=0.3))
    )
    assert sampled_counts.total() == 0.3 * ROWS
    assert sampled_counts[None, ERROR_PAGE, "web"] == pytest.approx(
        0.3 * REPEATS, rel=0.15
    )


def test_sharding_gives_duplicates_contiguous_positions_without_task_skew(
    spark, flooded, tmp_path
):
    tagged_df = flooded.withColumn("tags", F.create_map(F.lit("lang"), F.lit("en")))
    tied_rows = [
        (None, ERROR_PAGE, {"lang": lang}) for lang in ("de", "fr", "fr", "es")
    ]
    tagged_df = tagged_df.union(spark.createDataFrame(tied_rows, tagged_df.schema))
    assigned_df = assign_shards(
        tagged_df, ShardMapStore(spark, str(tmp_path)).rebalance(tagged_df, 8)
    )
    rows = assigned_df.withColumn("task", F.spark_partition_id()).collect()

    shard_sizes = Counter(row.shard for row in rows)
    expected_positions = [
        (shard, position)
        for shard in sorted(shard_sizes)
        for position in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.position) for row in rows) == expected_positions
    assert Counter(row.tags["lang"] for row in rows) == {
        "en": ROWS,
        "de": 1,
        "fr": 2,
        "es": 1,
    }
    assert (
        max(Counter(row.task for row in rows if row.doc_id is None).values())
        < REPEATS / 3
    )


def test_sharding_plan_has_no_union_without_hot_ids(spark, flooded, tmp_path):
    distinct_df = flooded.dropna()
    assert "Union" not in get_physical_plan(
        assign_shards(
            distinct_df, ShardMapStore(spark, str(tmp_path)).rebalance(distinct_df, 8)
        )
    )


def test_vectors_with_duplicate_ids_are_separate_candidates(spark):
    ids_df = spark.range(300).selectExpr("if(id % 3 = 0, 297, id) as vec_id")
    vectors_df = ids_df.withColumn(
        "embedding", F.array(F.col("vec_id").cast("float"), F.lit(1).cast("float"))
    )
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), 104, code_block=30
    ).orderBy("rank")
    assert [row.vec_id for row in results_df.collect()] == [
        299,
        298,
        *[297] * 100,
        296,
        295,
    ]


def test_duplicate_labels_do_not_dominate_training_sample(spark):
    docs_df = spark.range(100).selectExpr(
        "id as doc_id", "concat(if(id < 20, 'nitwit ', 'friend '), id) as text"
    )
    labels_df = (
        spark.range(ROWS)
        .selectExpr("if(id < 100, id, 0) as doc_id")
        .selectExpr("doc_id", "doc_id < 20 as toxic")
    )
    model = fit_toxicity(docs_df, labels_df, TrainingConfig(texts_per_label=100))
    assert collect_row_counts(
        docs_df.filter(model.score("text") >= 0.5).select("doc_id")
    ) == {(doc_id,): 1 for doc_id in range(20)}
