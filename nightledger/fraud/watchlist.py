"""Watchlist of documents about to expire, so that clients can be notified before the rules flag them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import date_literal
from nightledger.operators.joins import lookup, union_all
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import ACCOUNTS, CLIENTS

_DOCUMENT_KEY = ["document_kind", "entity_key"]


def find_expiring_documents(
    facts: DataFrame, histories: DimensionHistories, run_date: date, days: int = 30
) -> DataFrame:
    """Find current passports and contracts expiring within ``days``, with their card count and last card use."""
    documents = union_all(
        histories.current(dimension).select(
            F.lit(kind).alias("document_kind"),
            F.col(dimension.key).alias("entity_key"),
            F.col(expiry_col).alias("valid_to"),
        )
        for kind, dimension, expiry_col in [
            ("passport", CLIENTS, "passport_valid_to"),
            ("contract", ACCOUNTS, "valid_to"),
        ]
    )
    days_left = F.datediff("valid_to", date_literal(run_date))
    expiring = documents.withColumn("days_left", days_left).filter(
        F.col("days_left").between(0, days)
    )

    last_uses = facts.groupBy("card_num").agg(F.max("trans_date").alias("last_used"))
    cards = histories.card_accounts().join(last_uses, "card_num", "left")
    account_owners = histories.current(ACCOUNTS).select("account_num", "client")
    document_keys = F.stack(
        F.lit(2), F.lit("passport"), "client", F.lit("contract"), "account_num"
    )
    card_usage = (
        lookup(cards, account_owners, "account_num", "inner")
        .select(document_keys.alias(*_DOCUMENT_KEY), "last_used")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.count("*").alias("cards"), F.max("last_used").alias("last_used"))
    )
    return expiring.join(card_usage, _DOCUMENT_KEY, "left").fillna({"cards": 0})
