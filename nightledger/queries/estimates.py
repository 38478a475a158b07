"""Queries based on approximate aggregations or machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud.verdicts import get_latest_verdicts
from nightledger.models import anomalies, fraud_score, segments
from nightledger.models.features import (
    build_behaviour_features,
    enrich_with_terminal_city,
)
from nightledger.operators import sketches
from nightledger.queries.common import create_scratch_store
from nightledger.schemas import CASE_REVIEWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.scratch import materialize


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards used in each city, per day and per trailing week."""
    export = Export(spark, data_dir)
    return sketches.estimate_active_cards(export.read(FACTS), export.histories)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per operation type and result, as a basis for alert thresholds."""
    return sketches.estimate_amount_quantiles(Export(spark, data_dir).read(FACTS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and terminals that account for at least 0.5 percent of all transactions."""
    return sketches.find_heavy_hitters(Export(spark, data_dir).read(FACTS))


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 4, 29)
) -> DataFrame:
    """Train on labeled transactions before the cutoff and score all later transactions from 0 to 1."""
    export = Export(spark, data_dir)
    features_df = build_behaviour_features(
        enrich_with_terminal_city(export.read(FACTS), export.histories)
    )
    return fraud_score.train_and_score(
        create_scratch_store(spark),
        features_df,
        get_latest_verdicts(export.read(CASE_REVIEWS)),
        cutoff,
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage features for each card and cluster the cards into four segments."""
    store = create_scratch_store(spark)
    features_df = materialize(
        segments.build_card_features(Export(spark, data_dir).read(FACTS))
    )
    segments.fit_segments(store, features_df)
    return segments.with_segment(store, features_df)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to normal card behaviour."""
    export = Export(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        enrich_with_terminal_city(export.read(FACTS), export.histories)
    )
