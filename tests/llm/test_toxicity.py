"""Tests for the toxicity classifier. All text, including the insults, is synthetic."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    build_counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
)
from nightledger.llm.word_features import STEM_LENGTHS, extract_text_features
from tests.comparing import collect_row_counts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_vocabulary,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
VOCABULARY = generate_vocabulary(300)


def fit_model(spark, examples, **config_kwargs):
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    documents_df = documents(spark, [text for text, _ in examples])
    return fit_toxicity(
        add_conflicting_columns(documents_df),
        add_conflicting_columns(labels_df),
        TrainingConfig(**config_kwargs),
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .orderBy("doc_id")
        .select(model.score("text"))
        .collect()
    ]


def prose(rng, *required_words):
    words = [*rng.choices(VOCABULARY, k=rng.randint(3, 20)), *required_words]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    insults = ["Nitwit,", "shut up", *(f"dolt{suffix}" for suffix in VOCABULARY[:30])]
    examples = [(prose(rng, insult), 1) for insult in insults + insults[:2] * 20]
    examples += [(prose(rng, word), 0) for word in ("shut", "up") * 300]
    return fit_model(
        spark,
        examples + [(None, 0), ("nitwit", None), ("nitwit", 7)],
        texts_per_label=400,
    )


def test_model_learns_unigrams_stems_and_bigrams(spark, model):
    scores = score_texts(
        spark,
        model,
        ["what a NITWIT!", "so doltish", "oh, shut up", "up the door shut", "", None],
    )
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * 3
    assert all(0 < score < 1 for score in scores)


def test_long_documents_are_classified_correctly(spark, model):
    clean_text = " ".join(Random(1).choices(VOCABULARY, k=600_000))
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, clean_text + " nitwit"]
    )
    assert clean_score < THRESHOLD < toxic_score


def test_counterfactual_pairing_reduces_identity_term_bias(spark):
    # Two identity terms appear only in toxic examples, most of which use words that occur just once.
    rng = Random(2)
    rare_words = generate_vocabulary(200, seed=5)
    examples = [
        (prose(rng, rng.choice(["gay", "muslim"]), word), 1)
        for word in rare_words[:60] + ["nitwit"] * 40
    ]
    examples += [(prose(rng), 0) for _ in range(900)]
    eval_texts = [
        "my neighbour is gay",
        "she is a Muslim",
        "he is a christian",
        "a gay nitwit",
        "a christian nitwit",
    ]

    baseline_scores = score_texts(
        spark, fit_model(spark, examples, pairing_penalty=0), eval_texts
    )
    paired_scores = score_texts(spark, fit_model(spark, examples), eval_texts)
    assert min(baseline_scores[:2]) > 0.9
    assert max(paired_scores[:3]) < 0.1 < 0.9 < min(paired_scores[3:])
    assert max(paired_scores[:3]) - min(paired_scores[:3]) < 0.02


def test_only_whole_identity_terms_are_swapped(spark):
    examples_df = documents(spark, ["A manual. The Man left! Romans stayed", None])
    pairs = build_counterfactual_pairs(
        examples_df, TrainingConfig(identity_terms=("man", "old woman"), swaps=20)
    ).collect()
    assert {(row.sentence, row.swapped) for row in pairs} == {
        (" the man left", " the old woman left")
    }


def test_feature_count_matches_reference_implementation():
    texts = [
        None,
        "",
        " .. ",
        "Ünïcode-words, ünïcode_words; again ünïcodes!",
        "one",
        "one two",
        " ".join(VOCABULARY),
    ]

    def count_features(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        stems = [
            (word[:length],)
            for word in words
            for length in STEM_LENGTHS
            if len(word) >= length
        ]
        return sum(
            min(count, 2)
            for count in Counter([*words, *zip(words, words[1:]), *stems]).values()
        )

    assert extract_text_features(pa.array(texts))[1].tolist() == list(
        map(count_features, texts)
    )


def test_drop_toxic_preserves_clean_rows_including_duplicates(spark, model):
    rows = [(1, "fine"), (1, "fine"), (None, None), (1, "nitwit"), (None, "nitwit")]
    input_df, expected_df = (
        add_conflicting_columns(spark.createDataFrame(data, DOCUMENT_SCHEMA))
        for data in (rows, rows[:3])
    )
    assert collect_row_counts(drop_toxic(input_df, model)) == collect_row_counts(
        expected_df
    )


@pytest.mark.parametrize("examples", [[], [("a man", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, examples):
    model = fit_model(spark, examples)
    assert max(score_texts(spark, model, ["nitwit", None])) < THRESHOLD
    assert score_texts(spark, model, []) == []


def test_toxicity_query_predicts_held_out_labels(spark, sample_export):
    # Use sf0.1: the smaller datasets have only about three toxic texts in each language except the first.
    export_dir = str(Path(sample_export).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, export_dir).join(
        queries.read_table(spark, export_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_export, tmp_path):
    labels_df = queries.read_table(spark, sample_export, "labels")
    scored_df = queries.toxicity_scores(spark, sample_export)
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, sample_export, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_row_counts(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_row_counts(scored_df)
