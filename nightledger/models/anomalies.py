"""Unsupervised anomaly scoring, to detect patterns that the fraud rules do not cover."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.values import is_declined
from nightledger.models.features import build_behaviour_features

# One bucket per combination of outcome (declined or not) and hour of the day.
_NUM_HOUR_OUTCOME_BUCKETS = 2 * 24


def compute_anomaly_scores(enriched_df: DataFrame) -> DataFrame:
    """Return the earliest time and highest anomaly score per ``trans_id`` in the output of ``enrich_with_terminal_city``.

    The score is a negative log-likelihood that assumes independent components: hour and outcome are
    modelled across all cards, while amount, city and velocity are modelled per card.
    """
    counts = dict(
        enriched_df.groupBy(_hour_outcome_bucket(is_declined())).count().collect()
    )
    total = sum(counts.values()) + _NUM_HOUR_OUTCOME_BUCKETS
    bucket_scores = F.lit(
        [
            math.log(total / (counts.get(bucket, 0) + 1))
            for bucket in range(_NUM_HOUR_OUTCOME_BUCKETS)
        ]
    )

    card_score = (
        F.col("amount_surprise") + F.col("city_surprise") + F.col("pace_surprise")
    )
    score = bucket_scores[_hour_outcome_bucket(F.col("is_declined"))] + card_score
    return (
        build_behaviour_features(enriched_df)
        .groupBy("trans_id")
        .agg(F.min("trans_date").alias("trans_date"), F.max(score).alias("score"))
    )


def _hour_outcome_bucket(declined: Column) -> Column:
    return 2 * F.hour("trans_date") + declined.cast("int")
