"""The four rules of the daily fraud report.

The report does not deduplicate its inputs: it joins to every open history row and counts every
stored fact row, so duplicates in either multiply findings. ``fraud.alerts`` applies the same rules
to deduplicated data instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from nightledger.fraud import patterns
from nightledger.functions.times import (
    MICROSECOND,
    date_literal,
    day_of,
    interval_literal,
    timestamp_literal,
    to_ticks,
)
from nightledger.functions.values import all_of, full_name, is_declined
from nightledger.operators.joins import (
    ORIGIN,
    propagate_key_counts,
    count_by_key,
    lookup,
    estimate_partitions,
    salted_lookup,
    shuffle_hash_lookup,
    union_all,
    with_source_partition_id,
)
from nightledger.operators.sequences import (
    SequenceSpec,
    apply_with_skew_handling,
    with_lags,
)
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from nightledger.sources.scratch import materialize

# Columns that trace a finding back to its transaction, card and account.
TRACE_COLUMNS = ("trans_id", "card_num", "account_num")


class _RunScope(NamedTuple):
    """The run date expression for each fact row, the latest run date, and the keys that partition rows by run."""

    day: Column
    last_day: date
    keys: Sequence[str] = ()

    @property
    def in_bulk(self) -> bool:
        """Whether this is a multi-day evaluation, where small extra jobs are worth running to avoid a fact shuffle."""
        return bool(self.keys)


def build_findings(
    facts: DataFrame,
    histories: DimensionHistories,
    run_date: date,
    run_time: datetime,
    fraud_types: Sequence[str] = patterns.FRAUD_TYPES,
    run_day_only: bool = False,
) -> DataFrame:
    """Return the findings of the selected rules in the report schema, without deduplicating them.

    ``passport``, ``fio`` and ``phone`` are null when the histories have no matching client. The two
    sequence rules also flag rows from the previous evening and rows dated after the run date, which
    appear in other days' reports too; set ``run_day_only`` to exclude them.
    """
    report_df = build_traced_findings(facts, histories, run_date, fraud_types).drop(
        "run_date", *TRACE_COLUMNS
    )
    report_df = report_df.withColumn("report_dt", timestamp_literal(run_time))
    return (
        report_df.filter(day_of("fraud_dt") == date_literal(run_date))
        if run_day_only
        else report_df
    )


def build_traced_findings(
    facts: DataFrame,
    histories: DimensionHistories,
    run_date: date,
    fraud_types: Sequence[str] = patterns.FRAUD_TYPES,
) -> DataFrame:
    """Return the rows of ``build_findings`` with ``run_date`` and ``TRACE_COLUMNS`` instead of the run time."""
    return _evaluate_rules(
        facts, histories, _RunScope(date_literal(run_date), run_date), fraud_types
    )


def filter_recent_facts(facts: DataFrame, start_date: date) -> DataFrame:
    """Return the facts needed to evaluate the rules for run dates on or after ``start_date``."""
    return _filter_since(facts, date_literal(start_date), patterns.TRAVEL_WINDOW)


def build_inputs_by_day(facts: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return each run date's facts, plus those in its lookback window, tagged with ``run_date``."""
    return with_run_dates(filter_recent_facts(facts, min(run_dates))).filter(
        F.col("run_date").isin(list(run_dates))
    )


def with_run_dates(facts: DataFrame) -> DataFrame:
    """Add each fact's own date as ``run_date``, duplicating it for the next day if it is in that day's lookback window."""
    latest_run_date = (
        F.col("trans_date") + interval_literal(patterns.TRAVEL_WINDOW - MICROSECOND)
    ).cast("date")
    return facts.withColumn(
        "run_date",
        F.explode(F.array_distinct(F.array(day_of("trans_date"), latest_run_date))),
    )


def build_findings_by_day(
    inputs_df: DataFrame, histories: DimensionHistories, last_run_date: date
) -> DataFrame:
    """Build the traced findings for every run date in the output of ``build_inputs_by_day``, in a single query plan."""
    return _evaluate_rules(
        inputs_df,
        histories,
        _RunScope(F.col("run_date"), last_run_date, ["run_date"]),
        patterns.FRAUD_TYPES,
    )


def diff_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return findings whose row counts differ between two reports, ignoring findings without a client."""
    combined_df = before_df.withColumn("is_after", F.lit(False)).unionByName(
        after_df.withColumn("is_after", F.lit(True))
    )
    return (
        combined_df.dropna()
        .groupBy("fraud_dt", "passport", "fio", "phone", "fraud_type")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )


def _evaluate_rules(
    facts: DataFrame,
    histories: DimensionHistories,
    runs: _RunScope,
    fraud_types: Sequence[str],
) -> DataFrame:
    finding_dfs = []
    if expiry_rules := [
        rule for rule in fraud_types if rule in patterns.EXPIRY_COLUMNS
    ]:
        finding_dfs.append(
            _detect_expired_documents(facts, histories, runs, expiry_rules)
        )
    if sequence_rules := [
        rule for rule in fraud_types if rule not in patterns.EXPIRY_COLUMNS
    ]:
        flagged_df = union_all(
            _SEQUENCE_RULES[rule](facts, histories, runs).select(
                "trans_date",
                *TRACE_COLUMNS,
                *runs.keys,
                F.lit(rule).alias("fraud_type"),
            )
            for rule in sequence_rules
        )
        with_accounts = shuffle_hash_lookup(
            flagged_df, _get_current_accounts(histories), "account_num"
        )
        finding_dfs.append(
            shuffle_hash_lookup(
                with_accounts, _get_current_clients(histories), "client_id"
            )
        )

    columns = [
        "trans_date as fraud_dt",
        "passport_num as passport",
        "fio",
        "phone",
        "fraud_type",
        "run_date",
        *TRACE_COLUMNS,
    ]
    return union_all(
        df.withColumn("run_date", runs.day).selectExpr(*columns) for df in finding_dfs
    )


def _detect_expired_documents(
    facts: DataFrame,
    histories: DimensionHistories,
    runs: _RunScope,
    fraud_types: Sequence[str],
) -> DataFrame:
    """Return the run date's transactions made after the client's passport or the account's contract expired."""
    # Few documents are expired, so join and filter the dimensions before joining them to the facts.
    account_holders = shuffle_hash_lookup(
        _get_current_accounts(histories), _get_current_clients(histories), "client_id"
    )
    expired_documents = union_all(
        account_holders.withColumns(
            {
                "fraud_type": F.lit(rule),
                "expired_on": F.col(patterns.EXPIRY_COLUMNS[rule]),
            }
        )
        for rule in fraud_types
    ).filter(F.col("expired_on") <= date_literal(runs.last_day))
    cards = shuffle_hash_lookup(
        histories.open(CARDS).select("card_num", "account_num"),
        expired_documents,
        "account_num",
        "inner",
    )
    if runs.in_bulk:
        # Materialize so Spark knows the size up front and can broadcast a small result instead of shuffling the facts.
        cards = materialize(cards)
    run_date_facts = facts.filter(day_of("trans_date") == runs.day)
    return lookup(run_date_facts, cards, "card_num", "inner").filter(
        patterns.has_expired()
    )


def _detect_two_cities(
    facts: DataFrame, histories: DimensionHistories, runs: _RunScope
) -> DataFrame:
    """Return transactions made within an hour of the account's previous transaction, in a different city.

    Scans all facts from one hour before the run date onwards. Cards without an open history row are
    treated as a single account.
    """
    cities = (
        histories.open(TERMINALS)
        .selectExpr("terminal_id as terminal", "terminal_city")
        .distinct()
    )
    cards = histories.open(CARDS).select("card_num", "account_num").distinct()
    recent_facts = _filter_since(facts, runs.day, patterns.TRAVEL_WINDOW)
    recent_facts = recent_facts.select(
        "card_num", "terminal", "trans_date", "trans_id", *runs.keys
    )
    ordering = SequenceSpec(
        ["account_num", *runs.keys],
        ["trans_date", "trans_id", "terminal_city", "card_num"],
    )
    if runs.in_bulk:
        return _find_city_hops_bulk(recent_facts, cities, cards, ordering)
    with_cities = shuffle_hash_lookup(recent_facts.distinct(), cities, "terminal")
    return _find_city_hops(
        shuffle_hash_lookup(with_cities, cards, "card_num"), ordering
    )


def _find_city_hops_bulk(
    facts: DataFrame, cities: DataFrame, cards: DataFrame, ordering: SequenceSpec
) -> DataFrame:
    """Run ``_find_city_hops`` in three shuffles (by terminal, card and account). Only hot accounts are sliced."""

    def detect_hops(visits: DataFrame, spec: SequenceSpec) -> DataFrame:
        return _find_city_hops(visits if spec.light else visits.distinct(), spec)

    observation = Observation()
    terminal_counts = materialize(count_by_key(facts, "terminal"))
    card_counts = materialize(
        count_by_key(facts, "card_num").observe(
            observation, F.sum("count").alias("facts")
        )
    )
    account_counts = materialize(
        propagate_key_counts(card_counts, cards, "account_num")
    )
    num_partitions = estimate_partitions(facts, observation.get["facts"] or 0)
    cities, cards = (df.hint("shuffle_hash") for df in (cities, cards))
    with_cities = salted_lookup(
        with_source_partition_id(facts),
        cities,
        "terminal",
        "trans_id",
        "left",
        terminal_counts,
        num_partitions,
    )
    visits = salted_lookup(
        with_cities.drop("terminal"),
        cards,
        "card_num",
        "trans_id",
        "left",
        card_counts,
        num_partitions,
    )
    return apply_with_skew_handling(
        visits.drop(ORIGIN),
        replace(ordering, partitions=num_partitions),
        account_counts,
        detect_hops,
    )


def _find_city_hops(visits: DataFrame, ordering: SequenceSpec) -> DataFrame:
    """Return visits that match the two-cities rule.

    Deduplicating the input is optional: a duplicate follows its original in the same city and is never flagged.
    """
    return with_lags(visits, ordering, patterns.previous_visit_lag()).filter(
        patterns.is_city_hop()
    )


def _detect_amount_probing(
    facts: DataFrame, histories: DimensionHistories, runs: _RunScope
) -> DataFrame:
    """Return successful transactions that follow three declines of decreasing amounts within 20 minutes.

    Scans all facts from 20 minutes before the run date onwards. Cards without an open history row are
    treated as a single card.
    """
    cards = (
        histories.open(CARDS)
        .groupBy("card_num")
        .agg(F.count("*").alias("open_rows"), F.min("account_num").alias("account_num"))
    )
    ordering = SequenceSpec(
        ["known_card", *runs.keys],
        ["trans_date", "trans_id", "amt", "oper_result", "card_num"],
    )
    recent_facts = _filter_since(facts, runs.day, patterns.PROBING_WINDOW).select(
        *runs.keys, *ordering.order
    )
    if runs.in_bulk:
        attempts = _count_duplicates(_filter_probe_candidates(recent_facts, cards))
    else:
        attempts = shuffle_hash_lookup(
            _count_duplicates(recent_facts), cards, "card_num"
        )
    # An attempt counts once per open row of its card. With multiple open rows every amount repeats,
    # so the sequence is never strictly decreasing and the card cannot be flagged.
    attempts = attempts.filter(F.isnull("open_rows") | (F.col("open_rows") == 1))
    attempts = attempts.withColumn(
        "known_card", F.when(F.isnotnull("open_rows"), F.col("card_num"))
    )
    # Duplicates of the first decline or the success fall outside the sequence; any other duplicate breaks it.
    no_inner_duplicates = all_of(
        F.col(f"decline_{offset}.copies") == 1
        for offset in range(1, patterns.PROBING_DECLINES)
    )
    lagged_df = with_lags(attempts, ordering, patterns.previous_declines_lag("copies"))
    return lagged_df.filter(patterns.is_probe() & no_inner_duplicates)


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _filter_probe_candidates(attempts: DataFrame, cards: DataFrame) -> DataFrame:
    """Join attempts to ``cards`` and keep those that can belong to or interrupt a probe, plus all on unknown cards.

    With time bucketed by ``PROBING_WINDOW``, a probe falls within two adjacent buckets that together
    contain at least three declines. Those buckets are kept in full, so attempts that become adjacent
    after filtering are too far apart to match.
    """
    bucket = to_ticks(F.col("trans_date"), patterns.PROBING_WINDOW)
    bucket_pairs = attempts.filter(is_declined()).select(
        "card_num", F.explode(F.array(bucket - 1, bucket)).alias("first")
    )
    bucket_pairs = (
        bucket_pairs.groupBy("card_num", "first")
        .count()
        .filter(F.col("count") >= patterns.PROBING_DECLINES)
    )
    start_buckets = bucket_pairs.groupBy("card_num").agg(
        F.collect_list("first").alias("firsts")
    )
    joined_df = shuffle_hash_lookup(
        attempts, shuffle_hash_lookup(cards, start_buckets, "card_num"), "card_num"
    )
    in_candidate_bucket = F.array_contains("firsts", bucket) | F.array_contains(
        "firsts", bucket - 1
    )
    return joined_df.filter(F.isnull("open_rows") | in_candidate_bucket).drop("firsts")


_SEQUENCE_RULES = {
    patterns.TWO_CITIES: _detect_two_cities,
    patterns.AMOUNT_PROBING: _detect_amount_probing,
}


def _filter_since(facts: DataFrame, run_date: Column, lookback: timedelta) -> DataFrame:
    return facts.filter(
        F.col("trans_date")
        > run_date.cast("timestamp_ntz") - interval_literal(lookback)
    )


def _get_current_accounts(histories: DimensionHistories) -> DataFrame:
    return histories.open(ACCOUNTS).selectExpr(
        "account_num", "valid_to", "client as client_id"
    )


def _get_current_clients(histories: DimensionHistories) -> DataFrame:
    client_cols = [
        "passport_num",
        "passport_valid_to",
        full_name().alias("fio"),
        "phone",
    ]
    return histories.open(CLIENTS).select("client_id", *client_cols)
