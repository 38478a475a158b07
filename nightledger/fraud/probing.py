"""Card velocity checks on deduplicated transactions across all dates. No card history is required."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.patterns import (
    PROBING_DECLINES,
    PROBING_WINDOW,
    first_decline,
    is_probe,
    previous_declines_lag,
)
from nightledger.functions.times import interval_literal, to_ticks
from nightledger.functions.values import is_declined
from nightledger.operators.joins import count_by_key, lookup, estimate_partitions
from nightledger.operators.sequences import (
    LagSpec,
    SequenceSpec,
    apply_with_skew_handling,
    with_forward_fill,
    with_lags,
    with_running_sums,
)
from nightledger.schemas import DECLINED, FACT_ORDER, MONEY_TOTAL, SUCCESS

_CARD_ORDER = [name for name in FACT_ORDER if name != "card_num"]


def probes(facts: DataFrame) -> DataFrame:
    """Return successful transactions that match the amount-probing rule, with the first of their three declines."""
    lagged_df = with_lags(
        _filter_probe_candidates(facts),
        SequenceSpec(["card_num"], _CARD_ORDER),
        previous_declines_lag(),
    )
    return lagged_df.filter(is_probe()).select(
        "card_num",
        "trans_id",
        "trans_date",
        "amt",
        first_decline("trans_date").alias("first_date"),
        first_decline("amt").alias("first_amt"),
    )


def find_decline_chains(facts: DataFrame) -> DataFrame:
    """Summarise each probe's full chain of decreasing declines within the probing window, regardless of length.

    A link is a decline whose amount exceeds that of the next row. The row that ends a chain is
    forward-filled from its last link in reverse time order, so chains are never collected into arrays.
    """
    newest_first = SequenceSpec(["card_num"], _CARD_ORDER, backwards=True)
    lagged_df = with_lags(
        _filter_probe_candidates(facts),
        newest_first,
        LagSpec("next", F.struct(*_CARD_ORDER), depth=2),
    )
    is_decreasing = F.col("amt") > F.col("next_1.amt")
    next_is_link = (F.col("next_1.oper_result") == DECLINED) & (
        F.col("next_1.amt") > F.col("next_2.amt")
    )
    chain_links = lagged_df.filter(is_declined() & is_decreasing).select(
        "card_num",
        *_CARD_ORDER,
        F.when(next_is_link, None).otherwise(F.col("next_1")).alias("run_end"),
    )
    declines = with_forward_fill(
        chain_links, newest_first, "outcome", F.col("run_end")
    ).filter(
        (F.col("outcome.oper_result") == SUCCESS)
        & (
            F.col("outcome.trans_date") - F.col("trans_date")
            <= interval_literal(PROBING_WINDOW)
        )
    )
    aggregations = {
        "declines": F.count("*"),
        "first_date": F.min("trans_date"),
        "first_amt": F.max("amt"),
        "terminals": F.count_distinct(F.nullif("terminal", "outcome.terminal")) + 1,
    }
    return (
        declines.groupBy("card_num", "outcome")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(F.col("declines") >= PROBING_DECLINES)
        .select(
            "outcome.trans_id",
            "card_num",
            "outcome.trans_date",
            "outcome.amt",
            *aggregations,
        )
    )


def find_bursts(
    facts: DataFrame,
    window_duration: timedelta = PROBING_WINDOW,
    threshold: int = PROBING_DECLINES,
) -> DataFrame:
    """Return each timestamp at which a card has more than ``threshold`` transactions in the trailing window.

    Both window bounds are inclusive. Spark recomputes a sliding frame for every row, which is quadratic
    on a hot card. Instead, each timestamp's totals are added to a running sum and subtracted
    ``window_duration`` later.
    """
    aggregations = {
        "trans_count": F.count("*"),
        "declined_count": F.count_if(is_declined()),
        "amt_sum": F.sum("amt"),
    }
    timestamp_totals = (
        facts.distinct()
        .groupBy("card_num", "trans_date")
        .agg(*(v.alias(k) for k, v in aggregations.items()))
    )
    is_exit = F.col("leaves")
    window_events = timestamp_totals.withColumn(
        "leaves", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn(
        "trans_date",
        F.when(
            is_exit, F.col("trans_date") + interval_literal(window_duration)
        ).otherwise(F.col("trans_date")),
    )
    deltas = {
        name: F.when(is_exit, -F.col(name)).otherwise(F.col(name))
        for name in aggregations
    }
    rolling_totals = apply_with_skew_handling(
        window_events,
        SequenceSpec(
            ["card_num"],
            ["trans_date", "leaves"],
            partitions=estimate_partitions(facts),
        ),
        count_by_key(facts, "card_num"),
        lambda df, ordering: with_running_sums(df, ordering, deltas),
    )
    return (
        rolling_totals.filter(~is_exit & (F.col("trans_count") > threshold))
        .withColumn("amt_sum", F.col("amt_sum").cast(MONEY_TOTAL))
        .select(*timestamp_totals.columns)
    )


def _filter_probe_candidates(facts: DataFrame) -> DataFrame:
    """Prefilter to distinct rows that can belong to or interrupt a probe, so most rows are never sorted.

    With time bucketed by ``PROBING_WINDOW``, a probe falls within two adjacent buckets that together
    contain at least ``PROBING_DECLINES`` declines for its card. All rows in those buckets are kept.
    """
    bucketed_df = facts.withColumn(
        "span", to_ticks(F.col("trans_date"), PROBING_WINDOW)
    )
    bucket_pairs = bucketed_df.filter(is_declined()).selectExpr(
        "card_num", "explode(array(span - 1, span)) as first_span"
    )
    candidate_pairs = (
        bucket_pairs.groupBy("card_num", "first_span")
        .count()
        .filter(F.col("count") >= PROBING_DECLINES)
    )
    candidate_buckets = candidate_pairs.selectExpr(
        "card_num", "explode(array(first_span, first_span + 1)) as span"
    )
    return (
        lookup(bucketed_df, candidate_buckets, ["card_num", "span"], "left_semi")
        .drop("span")
        .distinct()
    )
