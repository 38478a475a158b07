"""Fraud verdicts derived from analyst reviews of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.joins import get_top_row_per_key, lookup


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each ``trans_id``."""
    decided_reviews = reviews.filter(F.isnotnull("is_fraud"))
    latest_reviews = get_top_row_per_key(
        decided_reviews, ["trans_id"], ["reviewed_at", "review_id", "is_fraud"]
    )
    return latest_reviews.select("trans_id", "is_fraud")


def get_defrauded_cards(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct cards with a transaction confirmed as fraud."""
    fraud_ids = get_latest_verdicts(reviews).filter("is_fraud").select("trans_id")
    return (
        lookup(facts, fraud_ids, "trans_id", "left_semi").select("card_num").distinct()
    )
