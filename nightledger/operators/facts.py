"""Fact table transformations: late-arriving data, deduplication and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import day_of, is_expired
from nightledger.operators.as_of import join_as_of
from nightledger.operators.deliveries import FACT_TARGET, with_drop_date
from nightledger.operators.joins import (
    ORIGIN,
    propagate_key_counts,
    get_top_row_per_key,
    count_by_key,
    lookup,
    salted_lookup,
    with_source_partition_id,
)
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import (
    ACCOUNTS,
    BY_TRANS_DAY,
    CARDS,
    CLIENTS,
    DATE,
    FACTS,
    TERMINALS,
    STRING,
    Table,
)
from nightledger.sources.scratch import materialize

MART = Table(
    "transaction_mart",
    {
        **FACTS.types,
        "account_num": STRING,
        "valid_to": DATE,
        "client_id": STRING,
        "fio": STRING,
        "passport_num": STRING,
        "passport_valid_to": DATE,
        "phone": STRING,
        **dict.fromkeys(TERMINALS.attributes, STRING),
    },
    BY_TRANS_DAY,
    distributed_by="trans_id",
    nullable=True,
)


def get_latest_deliveries(df: DataFrame, suffix: str) -> DataFrame:
    """Return the latest complete record for each transaction in the fact schema, regardless of its date.

    Records are ranked by drop date, then file name, then the remaining columns, all descending.
    """
    candidates_df = with_drop_date(df, suffix).select(
        "drop_date", "file_name", *FACT_TARGET.projection()
    )
    order_columns = [name for name in candidates_df.columns if name != "trans_id"]
    latest_df = get_top_row_per_key(
        candidates_df.dropna(subset=FACTS.columns), ["trans_id"], order_columns
    )
    return latest_df.select(*FACTS.columns)


def find_lost_deliveries(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return transactions that never arrived in their own day's drop and are missing from the fact table."""
    delivered_df = (
        with_drop_date(df.dropna(subset=["trans_id", "trans_date"]))
        .groupBy("trans_id")
        .agg(
            F.min("trans_date").alias("first_trans_date"),
            F.min("drop_date").alias("first_drop_date"),
            F.count("*").alias("deliveries"),
            F.bool_or(day_of("trans_date") == F.col("drop_date")).alias("came_on_date"),
        )
    )
    # Filter the facts to the discarded IDs first. Materializing those IDs gives Spark their size,
    # so it can broadcast them when small and avoid shuffling the facts.
    discarded_df = materialize(
        delivered_df.filter(~F.col("came_on_date")).drop("came_on_date")
    )
    loaded_ids_df = (
        facts.select("trans_id")
        .distinct()
        .join(discarded_df.select("trans_id"), "trans_id", "left_semi")
    )
    missing_df = discarded_df.join(loaded_ids_df, "trans_id", "left_anti")
    return missing_df.withColumn(
        "days_late", F.datediff("first_drop_date", day_of("first_trans_date"))
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Return the distinct fact rows, with each row's occurrence count in ``copies``."""
    return facts.groupBy(*FACTS.columns).agg(F.count("*").alias("copies"))


def with_id_conflicts(distinct_facts: DataFrame) -> DataFrame:
    """Add an ``id_conflict`` flag marking rows that share their ``trans_id`` with another row."""
    duplicate_ids_df = (
        distinct_facts.groupBy("trans_id").count().filter(F.col("count") > 1)
    )
    return (
        lookup(distinct_facts, duplicate_ids_df, "trans_id")
        .withColumn("id_conflict", F.isnotnull("count"))
        .drop("count")
    )


def with_current_details(facts: DataFrame, histories: DimensionHistories) -> DataFrame:
    """Enrich facts with the current account, cardholder and terminal, without dropping or duplicating rows."""
    # Join the cardholder columns last because they are wider.
    card_counts = count_by_key(facts, "card_num")
    terminal_counts = count_by_key(facts, "terminal")
    enriched_df = salted_lookup(
        with_source_partition_id(facts),
        histories.terminals(),
        "terminal",
        "trans_id",
        counts=terminal_counts,
    )
    return salted_lookup(
        enriched_df,
        histories.card_holders(),
        "card_num",
        "trans_id",
        counts=card_counts,
    ).drop(ORIGIN)


def check_expiry_as_of(facts: DataFrame, histories: DimensionHistories) -> DataFrame:
    """Join each transaction to its contract and passport as of the transaction time, and add expiry flags."""
    df = with_source_partition_id(facts.select("trans_id", "trans_date", "card_num"))
    card_counts = count_by_key(facts, "card_num")
    account_counts = propagate_key_counts(
        card_counts, histories.all(CARDS), "account_num"
    )
    client_counts = propagate_key_counts(
        account_counts, histories.all(ACCOUNTS), "client"
    ).toDF("client_id", "count")

    df = join_as_of(
        df, "trans_date", histories.all(CARDS), CARDS, ["account_num"], card_counts
    )
    df = join_as_of(
        df,
        "trans_date",
        histories.all(ACCOUNTS),
        ACCOUNTS,
        ["valid_to", "client"],
        account_counts,
    )
    df = df.withColumnRenamed("client", "client_id")
    passport_columns = ["passport_num", "passport_valid_to"]
    df = join_as_of(
        df,
        "trans_date",
        histories.all(CLIENTS),
        CLIENTS,
        passport_columns,
        client_counts,
    )
    return df.drop(ORIGIN).withColumns(
        {
            "contract_expired": is_expired(F.col("trans_date"), F.col("valid_to")),
            "passport_expired": is_expired(
                F.col("trans_date"), F.col("passport_valid_to")
            ),
        }
    )
