from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.documents import deterministic_uniform
from nightledger.llm.mixing import (
    apply_mix,
    named_weights,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from tests.comparing import collect_row_counts
from tests.llm.corpora import generate_vocabulary, add_conflicting_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def allocate_budget_iteratively(sizes, weights, budget):
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped_sources)
        budget_per_weight = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped_sources) or 1
        )
        sources_over_cap = {
            source
            for source in sizes.keys() - capped_sources
            if weights[source] * budget_per_weight > 3 * sizes[source]
        }
        if not sources_over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped_sources
                    else weights[source] * budget_per_weight
                )
                for source in sizes
            }
        capped_sources |= sources_over_cap


def assign_round_robin_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}


@pytest.mark.parametrize("budget_share", [0.2, 1, 2.9, 4])
def test_caps_targets_and_redistributes_excess(spark, budget_share):
    sizes = {
        "b": 10,
        "B": 4000,
        "é": 0,
        "￿": 90,
        "😀": 700,
        None: 55,
        "": 55,
        "a": 20_000,
        "z": 1,
    }
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets_df = compute_source_targets(
        df, cyclic_weights([5, 2, 1]), budget_share, 3
    ).select("source", "target")
    expected = allocate_budget_iteratively(
        sizes, assign_round_robin_weights(sizes), budget_share * sum(sizes.values())
    )
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_pareto_sampling_selects_fixed_size_sample_with_smallest_odds_ratios(spark):
    df = spark.range(4000).selectExpr(
        "id doc_id", "'a b c' text", "'web' source", "id % 2 quality"
    )
    plan_df = plan_mix(
        df, F.lit(1), budget_share=1.3, preference=lambda _: F.col("quality")
    )
    rows = plan_df.select(
        "doc_id", "copies", deterministic_uniform("key", F.lit(0)).alias("random")
    ).collect()
    assert Counter(row.copies for row in rows) == {1: 2800, 2: 1200}

    def compute_odds_ratio(row):
        inclusion_prob = 0.3 + 0.21 * (row.doc_id % 2 - 0.5)
        return row.random / (1 - row.random) / (inclusion_prob / (1 - inclusion_prob))

    assert {row.copies for row in sorted(rows, key=compute_odds_ratio)[:1200]} == {2}
    assert sum(
        row.copies - 1 for row in rows if row.doc_id % 2
    ) / 2000 == pytest.approx(0.405, abs=0.03)


def test_plan_depends_on_seed_but_not_on_partitioning(spark, settings):
    rng = Random(0)
    vocabulary = generate_vocabulary(50)
    rows = [
        (
            doc_id,
            " ".join(rng.choices(vocabulary, k=rng.randint(1, 99))),
            f"s{doc_id % 4}",
        )
        for doc_id in range(600)
    ]
    df = spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA)
    weights = cyclic_weights([5, 2, 1])
    baseline = collect_row_counts(plan_mix(df, weights).drop("key"))
    assert collect_row_counts(plan_mix(df, weights, seed=1).drop("key")) != baseline
    with settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        assert (
            collect_row_counts(plan_mix(df.repartition(5), weights).drop("key"))
            == baseline
        )


def test_upsampling_preserves_columns_of_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "b", None),
        (2, None, None),
        (3, " ", "blank"),
    ]
    rows += [(4, long_text, "out")]
    df = add_conflicting_columns(spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA))
    plan_df = plan_mix(df, named_weights({None: 1, "blank": 5, "out": -1}))
    expected_df = add_conflicting_columns(
        spark.createDataFrame(rows[:3] * 3, SOURCED_DOCUMENT_SCHEMA)
    )
    assert plan_df.count() == len(rows)
    assert collect_row_counts(apply_mix(df, plan_df)) == collect_row_counts(expected_df)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_returns_no_rows_for_empty_table_or_null_text(spark, rows):
    df = spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA)
    assert apply_mix(df, plan_mix(df, cyclic_weights([5, 2, 1]))).collect() == []


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_export):
    mix_df = queries.source_mix(spark, sample_export).drop("source")
    rows_by_source = defaultdict(list)
    for row in mix_df.join(
        queries.read_table(spark, sample_export, "documents"), "doc_id", "right"
    ).collect():
        assert row.size == len(row.text.encode().split())
        assert row.taken in range(0, 3 * row.size + 1, row.size)
        rows_by_source[row.source].append(row)

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in allocate_budget_iteratively(
        sizes, assign_round_robin_weights(sizes), sum(sizes.values())
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
