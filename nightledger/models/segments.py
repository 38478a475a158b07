"""Cluster cards into segments with similar spending behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.values import is_declined
from nightledger.models.features import log_amount
from nightledger.schemas import WITHDRAWAL
from nightledger.sources.store import Store

SEGMENT_FEATURES = ("mean_log_amt", "declined_share", "cash_share")

# A smaller standard deviation is just floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def build_card_features(facts: DataFrame) -> DataFrame:
    """Compute the ``SEGMENT_FEATURES`` for each card from its deduplicated transactions."""
    values = (log_amount(), is_declined(), F.col("oper_type") == WITHDRAWAL)
    means = [
        F.avg(value.cast("double")).alias(name)
        for name, value in zip(SEGMENT_FEATURES, values)
    ]
    return facts.distinct().groupBy("card_num").agg(*means)


def fit_segments(
    store: Store, card_features: DataFrame, num_segments: int = 4, seed: int = 1
) -> None:
    """Run k-means on the standardised card features, and store the scaling parameters and centroids."""
    summary = card_features.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in SEGMENT_FEATURES
        )
    ).first()
    scaling = {
        name: {
            "mean": mean or 0.0,
            "factor": 1 / stddev if stddev and stddev > _MIN_STDDEV else 0.0,
        }
        for name, (mean, stddev) in summary.asDict().items()
    }
    centroids = [[0.0] * len(SEGMENT_FEATURES)]
    if any(scale["factor"] for scale in scaling.values()):
        points = card_features.select(
            array_to_vector(F.array(*_standardise_features(scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    store.commit("segments", notes={"scaling": scaling, "means": centroids})


def with_segment(store: Store, card_features: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid in the latest stored model."""
    model_params = store.steps("segments")[-1].notes
    point = _standardise_features(model_params["scaling"])
    distances = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(point, centroid)).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(model_params["means"])
    ]
    return card_features.withColumn(
        "segment", F.array_min(F.array(*distances))["segment"]
    )


def _standardise_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    return [
        (F.col(name) - scaling[name]["mean"]) * scaling[name]["factor"]
        for name in SEGMENT_FEATURES
    ]
