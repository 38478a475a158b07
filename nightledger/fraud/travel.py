"""Variants of the two-cities (impossible travel) rule, run on deduplicated transactions across all days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud.patterns import TRAVEL_WINDOW, is_city_hop, previous_visit_lag
from nightledger.functions.times import interval_literal
from nightledger.operators.joins import (
    propagate_key_counts,
    count_by_key,
    lookup,
    estimate_partitions,
    salted_lookup,
)
from nightledger.operators.sequences import (
    LagSpec,
    SequenceSpec,
    apply_with_skew_handling,
    with_forward_fill,
    with_lags,
)
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import FACT_ORDER

SWEEP_MINUTES = (5, 15, 30, 60, 120, 240)


def find_city_hops(
    facts: DataFrame,
    histories: DimensionHistories,
    time_limit: timedelta = TRAVEL_WINDOW,
) -> DataFrame:
    """Find an account's consecutive transactions in different cities, less than ``time_limit`` apart."""
    with_account = lookup(
        facts.distinct(), histories.card_accounts(), "card_num", "inner"
    )
    with_city = lookup(with_account, histories.terminal_cities(), "terminal")
    hops = with_lags(
        with_city, SequenceSpec(["account_num"], FACT_ORDER), previous_visit_lag()
    ).filter(is_city_hop(time_limit))
    return hops.selectExpr(
        "account_num",
        "trans_id",
        "trans_date",
        "terminal_city",
        "visit_1.trans_date as previous_date",
        "visit_1.terminal_city as previous_city",
    )


def sweep_time_limits(
    facts: DataFrame,
    histories: DimensionHistories,
    minutes: Sequence[int] = SWEEP_MINUTES,
) -> DataFrame:
    """Count the alerts the rule would raise, and the accounts affected, for each time limit."""
    elapsed = F.col("trans_date") - F.col("previous_date")
    account_counts = (
        find_city_hops(facts, histories, timedelta(minutes=max(minutes)))
        .groupBy("account_num")
        .agg(
            *(
                F.count_if(elapsed < interval_literal(timedelta(minutes=limit))).alias(
                    f"within_{limit}"
                )
                for limit in minutes
            )
        )
    )
    count_structs = [
        F.struct(
            F.lit(limit).alias("window_minutes"),
            F.zeroifnull(F.sum(f"within_{limit}")).alias("alerts"),
            F.count_if(F.col(f"within_{limit}") > 0).alias("accounts"),
        )
        for limit in minutes
    ]
    return account_counts.agg(F.array(*count_structs).alias("limits")).select(
        F.inline("limits")
    )


def find_cross_city_visits(
    facts: DataFrame,
    histories: DimensionHistories,
    time_limit: timedelta = TRAVEL_WINDOW,
) -> DataFrame:
    """Find visits whose account was in another city at the same time or less than ``time_limit`` earlier.

    A visit is a distinct (account, timestamp, city). Each is returned with the latest matching visit to
    another city, with ties broken by the smallest city name. No self-join is needed: with cities sorted
    in descending order within a timestamp, the match is either the last visit at the same timestamp or
    the one just before the current run of visits to this city.
    """
    card_counts = count_by_key(facts, "card_num")
    terminal_counts = count_by_key(facts, "terminal")
    accounts = histories.card_accounts()
    card_uses = facts.select("card_num", "terminal", "trans_date").distinct()
    partitions = estimate_partitions(facts)
    cities = histories.terminal_cities()
    with_account = salted_lookup(
        card_uses, accounts, "card_num", "trans_date", "inner", card_counts, partitions
    )
    with_city = salted_lookup(
        with_account,
        cities,
        "terminal",
        "trans_date",
        "inner",
        terminal_counts,
        partitions,
    )
    visits = with_city.select("account_num", "trans_date", "terminal_city").distinct()

    order_cols = ["trans_date", "terminal_city"]
    ordering = SequenceSpec(
        ["account_num"], order_cols, opposed=["terminal_city"], partitions=partitions
    )
    with_other = apply_with_skew_handling(
        visits,
        ordering,
        propagate_key_counts(card_counts, accounts, "account_num"),
        _with_other_city_visit,
    )
    within_limit = with_other.filter(
        F.col("trans_date") - F.col("other.other_date") < interval_literal(time_limit)
    )
    return within_limit.select(*visits.columns, "other.*")


def _with_other_city_visit(visits: DataFrame, ordering: SequenceSpec) -> DataFrame:
    def null_if_same_city(col_name: str) -> Column:
        return F.when(
            F.col(col_name)["other_city"] != F.col("terminal_city"), F.col(col_name)
        )

    visit = F.struct(
        F.col("trans_date").alias("other_date"),
        F.col("terminal_city").alias("other_city"),
    )
    timestamp_window = Window.partitionBy("_slice", "account_num", "trans_date")
    visits = ordering.sliced(visits).withColumn(
        "smallest_now", F.min(visit).over(timestamp_window)
    )
    visits = with_lags(visits, ordering, LagSpec("before", visit))
    visits = with_forward_fill(
        visits, ordering, "came_from", null_if_same_city("before_1")
    )
    return visits.withColumn(
        "other", F.coalesce(null_if_same_city("smallest_now"), "came_from")
    )
