"""Views of an SCD Type 2 history: all rows, open rows, or one current row per key."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import date_literal, day_of
from nightledger.functions.values import full_name
from nightledger.operators.joins import get_top_row_per_key, sort_merge_lookup
from nightledger.operators.sequences import (
    VERSION_SPREAD,
    LagSpec,
    SequenceSpec,
    with_lags,
)
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    OPEN_END_DATE,
    TERMINALS,
    Dimension,
)


def is_open() -> Column:
    return day_of("end_dt") == date_literal(OPEN_END_DATE)


def get_latest_rows(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each key's row with the latest start_dt, breaking ties by the greatest values in column order."""
    return get_top_row_per_key(df, [dimension.key], ["start_dt", *dimension.attributes])


def version_ordering(
    dimension: Dimension, *tie_breakers: str, backwards: bool = False
) -> SequenceSpec:
    return SequenceSpec(
        [dimension.key], ["start_dt", *tie_breakers], backwards, VERSION_SPREAD
    )


def with_next_start(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``next_start``, which is null for a key's last row. Expects one row per key and start_dt."""
    with_next_df = with_lags(
        df,
        version_ordering(dimension, backwards=True),
        LagSpec("next", F.col("start_dt")),
    )
    return with_next_df.withColumnRenamed("next_1", "next_start")


def dimension_summary_columns(
    dimension: Dimension, attributes_alias: str
) -> list[Column]:
    """Return columns that map any dimension to a common schema, with pipe-delimited attributes in ``attributes_alias``."""
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("entity_key"),
        F.col("start_dt"),
        F.concat_ws(
            "|", *(F.col(name).cast("string") for name in dimension.attributes)
        ).alias(attributes_alias),
    ]


class DimensionHistories:
    """Lazy access to the four dimension histories. ``read_history`` is called only for those a job uses."""

    def __init__(self, read_history: Callable[[Dimension], DataFrame]):
        self.all = cache(read_history)

    def open(self, dimension: Dimension) -> DataFrame:
        """Return all open rows. Uniqueness is not enforced, so a key can have several or none."""
        return self.all(dimension).filter(is_open())

    def current(self, dimension: Dimension) -> DataFrame:
        """Return the latest open row of each key that has one."""
        return get_latest_rows(self.open(dimension), dimension)

    def card_accounts(self) -> DataFrame:
        return self.current(CARDS).select("card_num", "account_num")

    def terminals(self) -> DataFrame:
        """Return current terminals, with the join key renamed to match the fact table."""
        return self.current(TERMINALS).select(
            F.col("terminal_id").alias("terminal"), *TERMINALS.attributes
        )

    def terminal_cities(self) -> DataFrame:
        return self.terminals().select("terminal", "terminal_city")

    def card_holders(self) -> DataFrame:
        """Return one row per current card, left-joined to its current account and client."""
        accounts_df = self.current(ACCOUNTS).select(
            "account_num", "valid_to", F.col("client").alias("client_id")
        )
        clients_df = self.current(CLIENTS).select(
            "client_id",
            full_name().alias("fio"),
            "passport_num",
            "passport_valid_to",
            "phone",
        )
        holders_df = sort_merge_lookup(
            sort_merge_lookup(self.card_accounts(), accounts_df, "account_num"),
            clients_df,
            "client_id",
        )
        return holders_df.select(
            "card_num", "account_num", "valid_to", *clients_df.columns
        )
