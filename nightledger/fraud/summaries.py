"""Fraud team reports: flagged transactions aggregated by day, client, terminal and case.

Every function takes the output of ``alerts.flag_transactions``, or of
``alerts.alerts_to_flagged_transactions`` applied to the stored alerts. Functions that compute a rate
also take the fact table, which is used only for counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud.alerts import ANY_RULE, meets
from nightledger.fraud.patterns import FRAUD_TYPES
from nightledger.functions.times import day_of, interval_literal
from nightledger.functions.values import sum_amounts
from nightledger.operators.joins import (
    count_by_key,
    lookup,
    estimate_partitions,
    sort_merge_lookup,
)
from nightledger.operators.sequences import SequenceSpec, apply_with_skew_handling
from nightledger.operators.versions import DimensionHistories
from nightledger.sources.scratch import materialize

CASE_GAP = timedelta(hours=24)

_RULES_AND_ANY = (*FRAUD_TYPES, ANY_RULE)


def build_daily_summary(flagged: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate flagged transaction counts, amounts and distinct clients by day, per rule and overall."""
    # A client has few flag combinations, so pre-aggregating shrinks the data before it is exploded by rule.
    pre_aggregated = flagged.groupBy(
        _trans_day(), "client_id", *map(meets, FRAUD_TYPES)
    ).agg(F.count("*").alias("rows"), F.sum("amt").alias("amt"))
    is_met = F.col("is_met")
    return (
        pre_aggregated.unionByName(
            _count_transactions(facts, _trans_day()), allowMissingColumns=True
        )
        .select("*", _explode_rules())
        .groupBy("trans_day", "fraud_type")
        .agg(
            F.sum(F.when(is_met, F.col("rows")).otherwise(0)).alias("flagged"),
            sum_amounts(F.when(is_met, F.col("amt"))).alias("amt_flagged"),
            F.count_distinct(F.when(is_met, F.col("client_id"))).alias(
                "clients_flagged"
            ),
            F.sum("transactions").alias("transactions"),
        )
    )


def top_clients(flagged: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top clients, ranked by number of rules matched and then by flagged amount."""
    client_totals = (
        flagged.filter(F.isnotnull("client_id"))
        .groupBy(_trans_day(), "client_id")
        .agg(
            *_aggregate_rule_flags(),
            F.count("*").alias("flagged"),
            sum_amounts("amt").alias("amt_flagged"),
        )
        .withColumn("rules_met", _count_matched_rules())
    )
    # Spark applies the limit in each task before the shuffle, so no single task receives all of a day's clients.
    rank_window = Window.partitionBy("trans_day").orderBy(
        F.desc("rules_met"), F.desc("amt_flagged"), "client_id"
    )
    ranked = client_totals.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select(
        "trans_day", "place", "client_id", "rules_met", "flagged", "amt_flagged"
    )


def compute_terminal_alert_rates(
    flagged: DataFrame, facts: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Compute the flagged transaction rate of each terminal, alongside the rate for its city."""
    terminal_counts = materialize(
        _count_transactions(facts, "terminal")
        .join(flagged.groupBy("terminal").count(), "terminal", "left")
        .join(histories.terminal_cities(), "terminal", "left")
        .select(
            "terminal",
            "terminal_city",
            "transactions",
            F.zeroifnull("count").alias("flagged"),
        )
    )
    city_rates = terminal_counts.groupBy("terminal_city").agg(
        (F.sum("flagged") / F.sum("transactions")).alias("city_rate")
    )
    flagged_rate = (F.col("flagged") / F.col("transactions")).alias("flagged_rate")
    return lookup(terminal_counts, city_rates, "terminal_city").select(
        *terminal_counts.columns, flagged_rate, "city_rate"
    )


def cases(flagged: DataFrame) -> DataFrame:
    """Sessionize each account's alerts into cases; a gap of more than 24 hours starts a new case.

    Large inputs increase the number of tasks rather than their size. In that case, all accounts except
    the hot keys are sessionized after a single shuffle.
    """
    alerts = materialize(
        flagged.select(
            "account_num", "card_num", "trans_date", "amt", *map(meets, FRAUD_TYPES)
        )
    )
    spans = alerts.dropna(subset=["account_num", "trans_date"]).withColumns(
        {
            "first_at": F.col("trans_date"),
            "last_at": F.col("trans_date"),
            "alerts": _count_matched_rules(),
        }
    )
    ordering = SequenceSpec(
        ["account_num"], ["first_at"], partitions=estimate_partitions(alerts)
    )
    if not ordering.partitions:
        return _aggregate_cases(spans, ordering)
    return apply_with_skew_handling(
        spans, ordering, count_by_key(alerts, "account_num"), _aggregate_cases
    )


def compute_rule_metrics(
    flagged: DataFrame, facts: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute precision and recall per rule and overall, over the transaction IDs that have a verdict."""
    frauds = verdicts.filter("is_fraud").join(
        facts.select("trans_id").distinct(), "trans_id", "left_semi"
    )
    # A transaction without an alert counts only if it is a false negative.
    transactions = flagged.unionByName(
        frauds.select("trans_id"), allowMissingColumns=True
    ).fillna(False)
    transactions = (
        transactions.groupBy("trans_id")
        .agg(*_aggregate_rule_flags())
        .join(verdicts, "trans_id", "left")
    )
    is_fraud = F.col("is_fraud")
    count_structs = [
        F.struct(
            F.lit(rule).alias("fraud_type"),
            F.count_if(meets(rule)).alias("flagged"),
            F.count_if(meets(rule) & is_fraud.isNotNull()).alias("judged"),
            F.count_if(meets(rule) & is_fraud).alias("confirmed"),
            F.count_if(~meets(rule) & is_fraud).alias("missed"),
        )
        for rule in _RULES_AND_ANY
    ]
    rule_counts = transactions.agg(F.array(*count_structs).alias("rules")).select(
        F.inline("rules")
    )
    return rule_counts.withColumns(
        {
            "precision_rate": F.try_divide("confirmed", "judged"),
            "recall_rate": F.try_divide(
                "confirmed", F.col("confirmed") + F.col("missed")
            ),
        }
    )


def _aggregate_cases(spans: DataFrame, ordering: SequenceSpec) -> DataFrame:
    sessionized = (
        _with_case_start(spans, ordering)
        if ordering.light
        else _aggregate_card_day_spans(spans, ordering)
    )
    return sessionized.groupBy("account_num", "opened_at").agg(
        F.max("last_at").alias("last_alert_at"),
        F.sum("alerts").alias("alerts"),
        F.count_distinct("card_num").alias("cards"),
        sum_amounts("amt").alias("amt_flagged"),
        F.concat_ws(
            ",", *(F.when(F.bool_or(meets(rule)), rule) for rule in FRAUD_TYPES)
        ).alias("fraud_types"),
    )


def _with_case_start(spans: DataFrame, ordering: SequenceSpec) -> DataFrame:
    """Add the case's ``opened_at`` to each alert span. Spans must not overlap or contain a gap over ``CASE_GAP``."""
    window = ordering.window()
    is_same_case = F.col("first_at") - F.lag("last_at").over(
        window
    ) <= interval_literal(CASE_GAP)
    with_starts = spans.withColumn(
        "opened_at", F.when(is_same_case, None).otherwise(F.col("first_at"))
    )
    return with_starts.withColumn("opened_at", F.max("opened_at").over(window))


def _aggregate_card_day_spans(spans: DataFrame, ordering: SequenceSpec) -> DataFrame:
    """Aggregate alerts into one span per card and day, with the case's ``opened_at``.

    A gap long enough to end a case cannot fit within a day, so case boundaries are computed on one row
    per account and day. Even for a hot account, the window partition has at most one row per day.
    """
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    totals = F.sum("alerts").alias("alerts"), F.sum("amt").alias("amt")
    card_days = spans.groupBy("account_num", _trans_day(), "card_num").agg(
        *time_bounds, *totals, *_aggregate_rule_flags()
    )
    account_days = _with_case_start(
        spans.groupBy("account_num", _trans_day()).agg(*time_bounds), ordering
    )
    join_keys = ["account_num", "trans_day"]
    return sort_merge_lookup(
        card_days, account_days.select(*join_keys, "opened_at"), join_keys, "inner"
    )


def _trans_day() -> Column:
    return day_of("trans_date").alias("trans_day")


def _count_transactions(facts: DataFrame, group_key: Column | str) -> DataFrame:
    return facts.distinct().groupBy(group_key).agg(F.count("*").alias("transactions"))


def _aggregate_rule_flags() -> list[Column]:
    return [F.bool_or(meets(rule)).alias(f"rule_{rule}") for rule in FRAUD_TYPES]


def _count_matched_rules() -> Column:
    return sum(meets(rule).cast("int") for rule in FRAUD_TYPES)


def _explode_rules() -> Column:
    rule_structs = [
        F.struct(F.lit(rule).alias("fraud_type"), meets(rule).alias("is_met"))
        for rule in _RULES_AND_ANY
    ]
    return F.inline(F.array(*rule_structs))
