import re
from random import Random

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries, queries_sql
from nightledger.llm.decontamination import (
    WORD_PATTERN,
    measure_contamination,
    decontaminate,
    winnow_fingerprints,
)
from tests.comparing import assert_matches_sql, collect_row_counts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_vocabulary,
    add_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def brute_force_contamination(text, items, window):
    words = re.findall(WORD_PATTERN, ascii_lower(text or ""))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text or ""))
        width = min(len(item_words), window)
        item_ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words)):
            if width and tuple(words[start : start + width]) in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, texts, items, window=10, **options):
    rows = measure_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA),
        window,
        **options,
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items, window
        )
        assert row.n_hit == len(hit_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
    return sum(row.n_hit > 0 for row in rows)


@pytest.mark.parametrize(
    ("distinct_words", "window", "filter_cells"),
    [(2, 10, 2**20), (40, 10, 1), (6, 13, 64), (9, 1, 8)],
)
def test_detects_all_overlapping_ngrams(spark, distinct_words, window, filter_cells):
    rng = Random(distinct_words)
    vocabulary = generate_vocabulary(distinct_words)
    lengths = range(8 if distinct_words == 2 else 1, 25)
    items = [rng.choices(vocabulary, k=length) for length in lengths]
    texts = [
        " ".join(
            rng.choices(vocabulary, k=rng.randint(0, 9))
            + apply_random_edits(rng.choice(items), i % 3, vocabulary, rng)
        )
        for i in range(150)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    assert (
        assert_matches_brute_force(
            spark, texts, items, window, filter_cells=filter_cells
        )
        > 50
    )


def test_handles_edge_case_texts_and_benchmark_items(spark):
    long_text = " ".join(generate_vocabulary(30_000) + [TEN_WORDS])
    texts = [
        None,
        "",
        " ,. ",
        TEN_WORDS.upper(),
        TEN_WORDS[4:],
        TEN_WORDS.replace(" ", "_\n"),
        "École",
        "école 😀x",
    ]
    texts += ["so " * 5000, long_text]
    items = [
        (1, TEN_WORDS),
        (1, TEN_WORDS),
        (10, TEN_WORDS + " more"),
        (2, None),
        (3, "?!"),
        (4, "ÉCOLE"),
        (None, "😀X"),
    ]
    items += [(5, "so " * 40)]
    assert assert_matches_brute_force(spark, texts, items) == 6


def test_winnowing_fingerprint_density_is_two_sevenths(spark):
    words_df = spark.createDataFrame(
        [(generate_vocabulary(20_000), 10)], "words array<string>, guarantee int"
    )
    positions = sorted(
        row.position
        for row in winnow_fingerprints(words_df, 10).select("position").collect()
    )
    assert len(positions) == pytest.approx(20_000 * 2 / 7, rel=0.03)
    assert {
        current - previous for previous, current in zip(positions, positions[1:])
    } == set(range(1, 7))


def test_preserves_columns_and_duplicates_of_clean_rows(spark):
    rows = [
        (1, TEN_WORDS),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, TEN_WORDS),
        (None, None),
        (3, TEN_WORDS),
        (3, TEN_WORDS),
    ]
    df = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame([(1, TEN_WORDS)], BENCHMARK_ITEM_SCHEMA)
    )
    assert collect_row_counts(decontaminate(df, benchmark_df)) == collect_row_counts(
        df.filter(~F.col("text").eqNullSafe(TEN_WORDS))
    )
    assert measure_contamination(df, benchmark_df).count() == len(set(rows))


def test_handles_empty_tables(spark):
    assert assert_matches_brute_force(spark, [TEN_WORDS, None], []) == 0
    assert assert_matches_brute_force(spark, [], [(1, TEN_WORDS)]) == 0


def test_benchmark_overlap_query_matches_sql(spark, sample_export):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_export),
        queries_sql.BENCHMARK_OVERLAP,
        sample_export,
    )
