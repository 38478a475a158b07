"""Persist fitted models as JSON so that later batches of a corpus are scored consistently."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from nightledger.llm.crf import CrfModel
from nightledger.llm.secret_scan import CharacterModel
from nightledger.llm.toxicity import ToxicityModel
from nightledger.llm.word_features import FeatureSet
from nightledger.sources.files import HadoopPath

Model = CrfModel | CharacterModel | ToxicityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file atomically. An existing file is never overwritten."""
    match model:
        case CrfModel():
            payload = {"kind": "main_text", **asdict(model)}
        case CharacterModel():
            payload = {"kind": "secrets", **asdict(model)}
        case ToxicityModel(features, weights, bias):
            payload = {
                "kind": "toxicity",
                "hashes": features.hashes.tolist(),
                "weights": weights.tolist(),
                "bias": bias,
            }
        case _:
            raise TypeError(f"a {type(model).__name__} is not a fitted model")
    HadoopPath(spark, path).publish_text(json.dumps(payload))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Its scores are identical to the original's."""
    match json.loads(HadoopPath(spark, path).read_text()):
        case {"kind": "main_text", "weights": weights, "transitions": transitions}:
            return CrfModel(weights, transitions)
        case {"kind": "secrets", "log_ratios": log_ratios}:
            return CharacterModel(log_ratios)
        case {"kind": "toxicity", "hashes": hashes, "weights": weights, "bias": bias}:
            return ToxicityModel(
                FeatureSet(np.array(hashes, np.uint64)), np.array(weights, float), bias
            )
        case _:
            raise ValueError(f"{path} holds no model")
