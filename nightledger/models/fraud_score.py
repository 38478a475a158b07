"""A supervised fraud scoring model trained on analyst verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_literal
from nightledger.models.features import FEATURES
from nightledger.schemas import DOUBLE, STRING, Table
from nightledger.sources.scratch import materialize
from nightledger.sources.store import Store, Write, new_folder_path

SCORES = Table("fraud_scores", {"trans_id": STRING, "score": DOUBLE})

DEFAULT_SCORE = 0.5


def train_and_score(
    store: Store, features: DataFrame, verdicts: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the transactions first seen before the cutoff, then score and evaluate on the rest.

    Rows are deduplicated by ``trans_id``, keeping the earliest.
    """
    earliest = F.min(F.struct("trans_date", F.array(*FEATURES).alias("values"))).alias(
        "first"
    )
    transactions = _with_label(
        features.groupBy("trans_id").agg(earliest).select("trans_id", "first.*"),
        verdicts,
        "left",
    )
    is_holdout = F.col("trans_date") >= timestamp_literal(cutoff)
    dataset = materialize(transactions.filter(is_holdout | F.isnotnull("label")))

    train(store, dataset.filter(~is_holdout))
    scores = score(store, dataset.filter(is_holdout).drop("label"))
    evaluate(store, verdicts)
    return scores


def train(store: Store, examples: DataFrame) -> None:
    """Fit and save a logistic regression of ``label`` on ``values``. Records no model unless both classes are present."""
    model_path = None
    if _has_both_labels(examples):
        model_path = new_folder_path("fraud_model")
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            _with_feature_vector(examples)
        ).save(store.locate(model_path))
    store.commit("train", notes={"model": model_path, "features": FEATURES})


def score(store: Store, df: DataFrame) -> DataFrame:
    """Score each row's ``values`` with the latest model and overwrite the stored scores."""
    if model_path := store.steps("train")[-1].notes["model"]:
        predictions = LogisticRegressionModel.load(store.locate(model_path)).transform(
            _with_feature_vector(df)
        )
        return store.replace(
            Write(
                SCORES,
                predictions.withColumn("score", vector_to_array("probability")[1]),
            )
        )
    return store.replace(Write(SCORES, df.withColumn("score", F.lit(DEFAULT_SCORE))))


def evaluate(store: Store, verdicts: DataFrame) -> float | None:
    """Record and return the ROC AUC of the stored scores, or None unless both classes are present."""
    holdout_df = materialize(_with_label(store.read(SCORES), verdicts, "inner"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df) if _has_both_labels(holdout_df) else None
    store.commit("evaluate", notes={"area_under_roc": auc})
    return auc


def _with_label(transactions: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    return transactions.join(
        verdicts.select("trans_id", F.col("is_fraud").cast(DOUBLE).alias("label")),
        "trans_id",
        how,
    )


def _has_both_labels(df: DataFrame) -> bool:
    return tuple(df.agg(F.min("label"), F.max("label")).first()) == (0, 1)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("values")))
