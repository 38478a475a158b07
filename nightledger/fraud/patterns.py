"""Definitions of the four fraud rules, shared by the daily report, the backfill and the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.times import interval_literal, is_expired
from nightledger.functions.values import all_of, is_declined, is_success
from nightledger.operators.sequences import LagSpec

# Fraud type codes used in the report.
EXPIRED_PASSPORT = "1"
EXPIRED_CONTRACT = "2"
TWO_CITIES = "3"
AMOUNT_PROBING = "4"
FRAUD_TYPES = (EXPIRED_PASSPORT, EXPIRED_CONTRACT, TWO_CITIES, AMOUNT_PROBING)

# The date column that each expiry rule compares with the transaction date.
EXPIRY_COLUMNS = {EXPIRED_PASSPORT: "passport_valid_to", EXPIRED_CONTRACT: "valid_to"}

# Rule thresholds: minimum plausible travel time between cities, and a probe's time window and decline count.
TRAVEL_WINDOW = timedelta(hours=1)
PROBING_WINDOW = timedelta(minutes=20)
PROBING_DECLINES = 3


def has_expired(last_day: str = "expired_on") -> Column:
    return is_expired(F.col("trans_date"), F.col(last_day))


def previous_visit_lag() -> LagSpec:
    """Return the lag spec for ``visit_1``, the timestamp and city of the previous row."""
    return LagSpec("visit", F.struct("trans_date", "terminal_city"))


def is_city_hop(travel_window: timedelta = TRAVEL_WINDOW) -> Column:
    """Return whether the previous visit was in a different known city, less than ``travel_window`` earlier."""
    elapsed = F.col("trans_date") - F.col("visit_1.trans_date")
    return (F.col("terminal_city") != F.col("visit_1.terminal_city")) & (
        elapsed < interval_literal(travel_window)
    )


def previous_declines_lag(*extra_cols: str, within: Sequence[str] = ()) -> LagSpec:
    """Return the lag spec for ``decline_1`` to ``decline_3``: previous timestamps and amounts, null unless declined."""
    decline = F.when(is_declined(), F.struct("trans_date", "amt", *extra_cols))
    return LagSpec("decline", decline, PROBING_DECLINES, within)


def first_decline(field: str) -> Column:
    return F.col(f"decline_{PROBING_DECLINES}.{field}")


def is_probe() -> Column:
    """Match a success directly after three declines, with strictly decreasing amounts, within ``PROBING_WINDOW``."""
    amounts = [
        F.col("amt"),
        *(F.col(f"decline_{offset}.amt") for offset in range(1, PROBING_DECLINES + 1)),
    ]
    is_decreasing = all_of(later < earlier for later, earlier in pairwise(amounts))
    elapsed = F.col("trans_date") - first_decline("trans_date")
    return is_success() & is_decreasing & (elapsed <= interval_literal(PROBING_WINDOW))
