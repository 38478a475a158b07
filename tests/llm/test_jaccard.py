import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import jaccard, queries, queries_sql
from nightledger.llm.expressions import WHITESPACE_TOKEN_PATTERN
from nightledger.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from nightledger.llm.prefixes import PrefixScheme, build_shingle_sets
from tests.comparing import assert_matches_sql, collect_row_counts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_vocabulary,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "one",
    " ONE ",
    "one two",
    "one\vtwo",
    "É",
    "é",
    "one two",
    "a a a a a a a",
]


def compute_shingles(text, width):
    words = re.findall(WHITESPACE_TOKEN_PATTERN, ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(texts, width, threshold):
    shingle_sets, cluster_ids, degrees = (
        [compute_shingles(text, width) for text in texts],
        list(range(len(texts))),
        Counter(),
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and len(shingle_sets[i] & shingle_sets[j]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[i] | shingle_sets[j]):
            degrees.update([i, j])
            merged_ids = {cluster_ids[i], cluster_ids[j]}
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    )


def generate_near_duplicates(seed):
    """Generate near-duplicates of varying length, transitive chains, templated texts and small-vocabulary texts."""
    rng, vocabulary, texts = Random(seed), generate_vocabulary(3000), []
    for length in [1, 3, 5, 8, 12, 18, 34, 66, 130, 260]:
        for words in (
            rng.choices(vocabulary, k=length),
            rng.choices(vocabulary[:3], k=length),
        ):
            texts += [
                apply_random_edits(words, rng.randint(0, 3), vocabulary, rng)
                for _ in range(6)
            ]
    chain_words = rng.choices(vocabulary, k=120)
    for _ in range(25):
        texts.append(chain_words := apply_random_edits(chain_words, 1, vocabulary, rng))
    texts += [
        apply_random_edits(vocabulary[:90], rng.randint(0, 3), vocabulary[:4], rng)
        for _ in range(80)
    ]
    texts += [
        vocabulary[100 : 100 + length] + [f"number{i}-{length}"]
        for length in (12, 60)
        for i in range(5)
    ]
    texts += [vocabulary[200:212] + [f"number{i}"] for i in range(3)] + [
        vocabulary[200:212]
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("width", "threshold", "splitting"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"class_limits": (2, 5), "block_bytes": 5000, "cell_shingles": 2000}),
        (1, 0.5, {"class_limits": (1, 3, 9), "cell_shingles": 700}),
        (2, 1.0, {"class_limits": ()}),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, width, threshold, splitting):
    texts = generate_near_duplicates(width)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), width, threshold, **splitting
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(
        texts, width, threshold
    )


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "4/5", "9/10", "1"])
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixScheme(Fraction(threshold), (4, 20))
    for union_size in [*range(1, 140), *range(1, 140), 255, 256, 257, 1100]:
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        frequencies = rng.choice(
            [[2, 3], [9, 10], [50, 51], [2, 9, 50]][rng.integers(4)], union_size
        )
        # Worst case for prefix filtering: the sets differ in their rarest tokens.
        differing_indices = np.argsort(frequencies, kind="stable")[
            : scheme.slack(union_size)
        ]
        drop_from_left = rng.random(len(differing_indices)) < rng.choice([0, 0.5])
        set_indices = [
            np.delete(np.arange(union_size), dropped)
            for dropped in (
                differing_indices[drop_from_left],
                differing_indices[~drop_from_left],
            )
        ]
        left_signatures, right_signatures = (
            scheme.signatures(tokens[indices], frequencies[indices], len(indices))[0]
            for indices in set_indices
        )
        assert len(np.intersect1d(left_signatures, right_signatures))


def test_token_combinations_reduce_candidate_pairs_for_frequent_tokens():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2**64, size=1000, dtype=np.uint64)
    token_sets = [np.sort(rng.choice(tokens, 40, replace=False)) for _ in range(200)]

    def count_candidate_pairs(class_limits):
        scheme = PrefixScheme(Fraction(9, 10), class_limits)
        signatures = [
            set(scheme.signatures(token_set, np.full(40, 5000), 40)[0])
            for token_set in token_sets
        ]
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert 10 * count_candidate_pairs((32, 1024)) < count_candidate_pairs(())


def test_shingle_set_sizes_match_reference():
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_vocabulary(50_000))]
    assert build_shingle_sets(pa.array(texts), 3)[1].tolist() == [
        len(compute_shingles(text, 3)) for text in texts
    ]


def test_long_texts_are_compared_without_truncation(spark):
    words = generate_vocabulary(40_000)
    texts = [
        " ".join(text_words)
        for text_words in (
            words[:30_000],
            words[:29_000],
            words[:20_000] + words[30_000:],
        )
    ]
    assert collect_row_counts(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 0.8)


def test_near_duplicates_are_not_joined_once_per_shared_signature(spark, monkeypatch):
    words = generate_vocabulary(200)
    join_input_counts = []
    original_lookup = jaccard.salted_lookup
    texts = [
        " ".join(words[start : 200 - trim]) for start in range(15) for trim in range(15)
    ]

    def spy_lookup(rows, *args, **kwargs):
        join_input_counts.append(rows.count())
        return original_lookup(rows, *args, **kwargs)

    monkeypatch.setattr(jaccard, "salted_lookup", spy_lookup)
    assert drop_near_duplicates(documents(spark, texts)).count() == 1
    assert max(join_input_counts) <= 2 * len(texts)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (None, "own"),
        (7, None),
        (8, None),
        (9, "x"),
        (9, "y"),
    ]
    df = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    expected_df = add_conflicting_columns(
        spark.createDataFrame([rows[1], *rows[4:]], DOCUMENT_SCHEMA)
    )
    assert collect_row_counts(drop_near_duplicates(df)) == collect_row_counts(
        expected_df
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)


def test_jaccard_join_query_matches_sql(spark, sample_export):
    assert_matches_sql(
        queries.jaccard_join(spark, sample_export),
        queries_sql.JACCARD_JOIN,
        sample_export,
    )
