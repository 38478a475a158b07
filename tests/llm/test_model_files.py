"""Tests for saving and loading models. The insults and the key used here are synthetic."""

import pytest

from nightledger.llm.crf import CrfSequence, fit_crf
from nightledger.llm.model_files import load_model, save_model
from nightledger.llm.toxicity import fit_toxicity
from tests.comparing import collect_row_counts
from tests.llm.corpora import documents


@pytest.fixture
def round_trip(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path / "model.json"))
        return load_model(spark, str(tmp_path / "model.json"))

    return save_and_load


def test_crf_model_round_trips_and_is_not_overwritten(round_trip):
    model = fit_crf([CrfSequence([["nav"], ["p", "long"]], [0, 1])], [[False, True]], 2)
    assert round_trip(model) == model
    with pytest.raises(FileExistsError):
        round_trip(model)


def test_toxicity_scores_are_unchanged_after_round_trip(spark, round_trip):
    docs_df = documents(
        spark, [f"{'nitwit' if i < 20 else 'friend'} {i}" for i in range(100)]
    )
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "doc_id < 20 as toxic"))
    score_counts = collect_row_counts(docs_df.select(model.score("text")))
    assert sorted(score_counts.values()) == [20, 80]
    assert (
        collect_row_counts(docs_df.select(round_trip(model).score("text")))
        == score_counts
    )
