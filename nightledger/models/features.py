"""Features that compare each transaction with its card's typical behaviour. They do not use fraud labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.fraud import patterns
from nightledger.functions.times import interval_literal, to_ticks
from nightledger.functions.values import is_declined
from nightledger.operators.joins import lookup
from nightledger.operators.sequences import LagSpec, SequenceSpec, with_lags
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import FACT_ORDER, WITHDRAWAL
from nightledger.sources.scratch import materialize

FEATURES = (
    "log_amt",
    "amount_surprise",
    "city_surprise",
    "pace_surprise",
    "log_gap",
    "log_card_rows",
    "recent_rows",
    "recent_declines",
    "is_declined",
    "is_withdrawal",
    "is_night",
    "is_city_hop",
)

_NIGHT_END_HOUR = 6
_SECOND = timedelta(seconds=1)
_SECONDS_PER_DAY = 86_400
# Smooth each card's variance with this many unit-variance pseudo-observations, since short histories are unreliable.
_PRIOR_ROWS = 3
# Added to every gap so that very short gaps do not inflate the score: terminals retry automatically.
_RETRY_SECONDS = 30


def log_amount() -> Column:
    return F.log1p(F.abs("amt"))


def enrich_with_terminal_city(
    facts: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Deduplicate transactions and add ``terminal_city``. Materialized because the features read it three times."""
    return materialize(
        lookup(facts.distinct(), histories.terminal_cities(), "terminal")
    )


def build_behaviour_features(enriched_df: DataFrame) -> DataFrame:
    """Return ``trans_id``, ``trans_date`` and the finite ``FEATURES`` for each row from ``enrich_with_terminal_city``.

    The ``*_surprise`` features approximate the negative log-likelihood of the amount, the city and the
    time since the previous transaction, given all of the card's transactions.
    """
    transactions = enriched_df.withColumns(
        {
            "place": F.coalesce("terminal_city", F.lit("")),
            "log_amt": log_amount(),
            "second": to_ticks(F.col("trans_date"), _SECOND),
        }
    )
    lag_spec = LagSpec(
        "visit",
        F.struct(
            "trans_date", "terminal_city", "second", is_declined().alias("declined")
        ),
        3,
    )
    lagged_df = with_lags(
        transactions, SequenceSpec(["card_num"], FACT_ORDER), lag_spec
    )
    profiled_df = lookup(
        lagged_df, _build_card_profiles(transactions), ["card_num", "place"], "inner"
    )

    recent_by_lag = {
        name: F.col("trans_date") - F.col(f"{name}.trans_date")
        <= interval_literal(patterns.PROBING_WINDOW)
        for name in lag_spec.columns.values()
    }
    gap = (
        F.coalesce(F.col("second") - F.col("visit_1.second"), "usual_gap")
        + _RETRY_SECONDS
    )
    features = {
        "log_amt": F.col("log_amt"),
        "amount_surprise": F.log1p(
            (F.col("log_amt") - F.col("usual_log_amt")) ** 2 / F.col("log_amt_variance")
        ),
        "city_surprise": F.log((F.col("card_rows") + 1) / F.col("place_rows")),
        "pace_surprise": -F.log(-F.expm1(-gap / F.col("usual_gap"))),
        "log_gap": F.log(gap),
        "log_card_rows": F.log("card_rows"),
        "recent_rows": sum(map(_indicator, recent_by_lag.values())),
        "recent_declines": sum(
            _indicator(is_recent & F.col(f"{name}.declined"))
            for name, is_recent in recent_by_lag.items()
        ),
        "is_declined": _indicator(is_declined()),
        "is_withdrawal": _indicator(F.col("oper_type") == WITHDRAWAL),
        "is_night": _indicator(F.hour("trans_date") < _NIGHT_END_HOUR),
        "is_city_hop": _indicator(patterns.is_city_hop()),
    }
    return profiled_df.select(
        "trans_id", "trans_date", *(features[name].alias(name) for name in FEATURES)
    )


def _build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Return the transaction count per card and city, joined with the card's statistics across all cities."""
    city_counts = transactions.groupBy("card_num", "place").agg(
        F.count("*").alias("place_rows")
    )
    count = F.count("*")
    card_stats = transactions.groupBy("card_num").agg(
        count.alias("card_rows"),
        F.avg("log_amt").alias("usual_log_amt"),
        ((F.var_pop("log_amt") * count + _PRIOR_ROWS) / (count + _PRIOR_ROWS)).alias(
            "log_amt_variance"
        ),
        ((F.max("second") - F.min("second") + _SECONDS_PER_DAY) / count).alias(
            "usual_gap"
        ),
    )
    return lookup(city_counts, card_stats, "card_num", "inner")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)
