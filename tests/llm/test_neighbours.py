import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries
from nightledger.llm.neighbours import InnerProductEstimator, build_index, search
from tests.llm.corpora import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def create_vector_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def compute_recall(results, vectors, k):
    vectors, hits = vectors.astype(float), 0
    for query_id in {row.query_id for row in results}:
        scores = vectors @ vectors[query_id]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted((scores[row.vec_id] for row in neighbours), reverse=True)
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


@pytest.mark.parametrize("shape", ["sphere", "far from the origin", "uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48)) + 20 * (shape == "far from the origin")
    vectors = (vectors * rng.lognormal(0, shape == "uneven lengths", (3000, 1))).astype(
        np.float32
    )
    df = create_vector_df(spark, vectors)
    results = search(
        build_index(df),
        df.filter("vec_id % 20 = 0"),
        20,
        query_block=40,
        code_block=1000,
    ).collect()
    assert len(results) == 150 * 20
    assert compute_recall(results, vectors, 20) >= 0.99


def test_estimates_are_unbiased_and_within_error_bound(spark):
    vectors = np.random.default_rng(2).standard_normal((2000, 64)).astype(np.float32)
    quantiser = build_index(create_vector_df(spark, vectors)).quantiser
    codes = pa.table(quantiser.encode(vectors))
    estimates, deviations = InnerProductEstimator(quantiser, codes)(vectors[:100])
    exact_scores = vectors[:100] @ vectors.T
    assert {len(code) for code in codes["code"].to_pylist()} == {32}
    assert np.polyfit(exact_scores.ravel(), estimates.ravel(), 1)[0] == pytest.approx(
        1, abs=0.02
    )
    assert (np.abs(estimates - exact_scores) <= 2.5 * deviations).mean() > 0.98
    is_rerank_candidate = (
        estimates + 2.5 * deviations >= np.sort(exact_scores, axis=1)[:, [-20]]
    )
    assert is_rerank_candidate.mean() < 0.15


def test_breaks_ties_by_lowest_id_across_blocks(spark):
    vectors = np.tile(np.float32([0.1, 0.7, -0.3]), (300, 1))
    df = create_vector_df(spark, vectors)
    results = (
        search(build_index(df), df.filter("vec_id = 2"), 5, code_block=50)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 1, 3, 4, 5]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [2.0**127, 2.0**127]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA)
    )
    results = search(build_index(df), df, 20).orderBy("query_id", "rank").collect()
    assert {row.query_id for row in results} == {0, 1, 2, 3}
    assert [row[2:] for row in results if row.query_id == 0] == [
        (2, 3 * 2.0**127),
        (1, 3.0),
        (3, -1.0),
        (3, -1.0),
    ]
    assert [row.vec_id for row in results if row.query_id == 3] == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_index(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert search(build_index(df), df, 20).collect() == []


def test_nearest_neighbours_query_meets_recall_target(spark, sample_export):
    embedding_rows = (
        queries.read_table(spark, sample_export, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    results = queries.nearest_neighbours(spark, sample_export).collect()
    assert {row.query_id for row in results} == set(range(0, len(embedding_rows), 20))
    assert (
        compute_recall(results, np.array([row.embedding for row in embedding_rows]), 20)
        >= 0.99
    )
