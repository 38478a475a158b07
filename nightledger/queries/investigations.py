"""Drill-down queries beyond the fraud report: rule variants, supporting evidence and graph analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud import networks, probing, travel, watchlist
from nightledger.fraud.verdicts import get_defrauded_cards
from nightledger.queries.common import EXPORT_DATE
from nightledger.schemas import CASE_REVIEWS, FACTS
from nightledger.sources.exports import Export


def two_cities_any_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits where the account was used in another city within the past hour, consecutively or not."""
    export = Export(spark, data_dir)
    return travel.find_cross_city_visits(export.read(FACTS), export.histories)


def two_cities_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the two-cities rule would raise for time windows from five minutes to four hours."""
    export = Export(spark, data_dir)
    return travel.sweep_time_limits(export.read(FACTS), export.histories)


def probing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each full chain of declined transactions with decreasing amounts that ends in a success."""
    return probing.find_decline_chains(Export(spark, data_dir).read(FACTS))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each timestamp at which a card has more than three transactions in the trailing 20 minutes."""
    return probing.find_bursts(Export(spark, data_dir).read(FACTS))


def expiry_watchlist(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """List passports and contracts that expire within 30 days, with the number of cards affected."""
    export = Export(spark, data_dir)
    return watchlist.find_expiring_documents(
        export.read(FACTS), export.histories, run_date
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by shared passports, phones and accounts."""
    return networks.find_linked_clients(Export(spark, data_dir).histories)


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards linked through accounts and owners to a card with confirmed fraud, with the hop count."""
    export = Export(spark, data_dir)
    return networks.find_exposed_cards(
        get_defrauded_cards(export.read(FACTS), export.read(CASE_REVIEWS)),
        export.histories,
    )


def terminal_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminal risk with personalized PageRank seeded from cards with confirmed fraud."""
    export = Export(spark, data_dir)
    facts_df = export.read(FACTS)
    return networks.compute_terminal_risk(
        facts_df, get_defrauded_cards(facts_df, export.read(CASE_REVIEWS))
    )
