"""Apply the four fraud rules to deduplicated data across all stored dates.

Unlike the daily report, this module deduplicates fact rows and joins to a single current dimension
row per key, so a transaction matches each rule at most once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud import patterns
from nightledger.functions.times import interval_literal
from nightledger.functions.values import any_of, is_declined
from nightledger.operators.joins import (
    ORIGIN,
    propagate_key_counts,
    deduplicate_rows,
    count_by_key,
    estimate_partitions,
    salted_lookup,
    with_source_partition_id,
)
from nightledger.operators.sequences import (
    SequenceSpec,
    apply_with_skew_handling,
    with_lags,
)
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import BY_TRANS_DAY, FACT_ORDER, FACTS, STRING, Table

ANY_RULE = "any"

ALERTS = Table(
    "alerts",
    {**FACTS.types, "fraud_type": STRING, "account_num": STRING, "client_id": STRING},
    BY_TRANS_DAY,
    distributed_by="trans_id",
    nullable=True,
)


def flag_transactions(facts: DataFrame, histories: DimensionHistories) -> DataFrame:
    """Return distinct transactions that match a rule, with their account, client and the flags read by ``meets``.

    Transactions whose card has no current row are never flagged. The facts are shuffled three times
    (by terminal, card and account) and sorted once. Only hot accounts need the extra slicing step.
    The number of tasks scales with the input, so task size stays bounded.
    """
    card_counts = count_by_key(facts, "card_num")
    terminal_counts = count_by_key(facts, "terminal")
    cities = histories.terminal_cities()
    num_partitions = estimate_partitions(facts)
    rows = salted_lookup(
        with_source_partition_id(facts),
        cities,
        "terminal",
        "trans_id",
        "left",
        terminal_counts,
        num_partitions,
    )
    rows = salted_lookup(
        rows,
        get_card_expiry_dates(histories),
        "card_num",
        "trans_id",
        "inner",
        card_counts,
        num_partitions,
    ).drop(ORIGIN)
    account_counts = propagate_key_counts(
        card_counts, histories.card_accounts(), "account_num"
    )
    return apply_with_skew_handling(
        rows,
        SequenceSpec(["account_num"], FACT_ORDER, partitions=num_partitions),
        account_counts,
        _apply_fraud_rules,
    )


def meets(fraud_type: str = ANY_RULE) -> Column:
    """Return whether a row from ``flag_transactions`` matches the given rule. Never null."""
    if fraud_type == ANY_RULE:
        return any_of(map(meets, patterns.FRAUD_TYPES))
    return F.col(f"rule_{fraud_type}")


def alerts(flagged_df: DataFrame) -> DataFrame:
    """Return one row per flagged transaction and matched rule."""
    matched_rule = F.explode(
        F.array(*(F.when(meets(rule), rule) for rule in patterns.FRAUD_TYPES))
    )
    return (
        flagged_df.withColumn("fraud_type", matched_rule)
        .filter(F.isnotnull("fraud_type"))
        .select(*ALERTS.columns)
    )


def alerts_to_flagged_transactions(alerts_df: DataFrame) -> DataFrame:
    """Invert ``alerts``, so summaries can be built from the alerts table without re-evaluating the rules."""
    flags = (
        F.bool_or(F.col("fraud_type") == rule).alias(f"rule_{rule}")
        for rule in patterns.FRAUD_TYPES
    )
    return alerts_df.groupBy(*FACTS.columns, "account_num", "client_id").agg(*flags)


def get_card_expiry_dates(histories: DimensionHistories) -> DataFrame:
    """Return each current card with its account, client, and contract and passport expiry dates."""
    return histories.card_holders().select(
        "card_num", "account_num", "client_id", *patterns.EXPIRY_COLUMNS.values()
    )


def expiry_alerts(facts: DataFrame, expiry_dates: DataFrame) -> DataFrame:
    """Return one row per fact row and expired document. Stateless, so it can run on each streaming micro-batch."""
    stack_args = [
        column
        for rule, expiry_col in patterns.EXPIRY_COLUMNS.items()
        for column in (F.lit(rule), expiry_col)
    ]
    unpivoted_expiry = F.stack(F.lit(len(patterns.EXPIRY_COLUMNS)), *stack_args).alias(
        "fraud_type", "expired_on"
    )
    return (
        salted_lookup(facts, expiry_dates, "card_num", "trans_id", "inner")
        .select("trans_id", "trans_date", "card_num", "client_id", unpivoted_expiry)
        .filter(patterns.has_expired())
    )


def _apply_fraud_rules(rows: DataFrame, ordering: SequenceSpec) -> DataFrame:
    rows = (
        _filter_alert_candidates(rows, ordering).distinct()
        if ordering.light
        else deduplicate_rows(rows, ordering.partitions)
    )
    rows = with_lags(rows, ordering, patterns.previous_visit_lag())
    # Each card has its own slice boundary rows. For an account with many cards that is nearly every row,
    # so partition by card as well to keep them out of a single task.
    rows = with_lags(
        rows,
        replace(ordering, keys=[*ordering.keys, "card_num"]),
        patterns.previous_declines_lag(),
    )
    rule_conditions = {
        **{
            rule: patterns.has_expired(expiry_col)
            for rule, expiry_col in patterns.EXPIRY_COLUMNS.items()
        },
        patterns.TWO_CITIES: patterns.is_city_hop(),
        patterns.AMOUNT_PROBING: patterns.is_probe(),
    }
    flags = [
        condition.eqNullSafe(True).alias(f"rule_{rule}")
        for rule, condition in rule_conditions.items()
    ]
    return rows.select(*FACTS.columns, "account_num", "client_id", *flags).filter(
        meets()
    )


def _filter_alert_candidates(rows: DataFrame, ordering: SequenceSpec) -> DataFrame:
    """Prefilter non-skewed accounts to the few rows that can match a rule or affect whether another row does.

    Keeps rows with an expired document, rows on either side of a rapid city change (including to or
    from a null city), and all rows from a decline to the end of its probing window. Rows that become
    adjacent after filtering are either too far apart for any rule, or in the same city and not part of a probe.
    """
    window = ordering.window("_slice")
    trans_time = F.col("trans_date")
    city = F.col("terminal_city")

    def is_rapid_city_change(offset: int) -> Column:
        in_travel_window = F.abs(
            F.lag(trans_time, offset).over(window) - trans_time
        ) < interval_literal(patterns.TRAVEL_WINDOW)
        return in_travel_window & ~city.eqNullSafe(F.lag(city, offset).over(window))

    last_decline_time = F.max(F.when(is_declined(), trans_time)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    in_probing_window = trans_time - last_decline_time <= interval_literal(
        patterns.PROBING_WINDOW
    )
    has_expired = any_of(map(patterns.has_expired, patterns.EXPIRY_COLUMNS.values()))
    is_candidate = (
        has_expired
        | in_probing_window
        | is_rapid_city_change(1)
        | is_rapid_city_change(-1)
    )
    return (
        ordering.sliced(rows)
        .withColumn("_matters", is_candidate)
        .filter("_matters")
        .select(*rows.columns)
    )
