"""Graph analyses of the links between clients, cards and terminals, and their exposure to confirmed fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators import graphs
from nightledger.operators.joins import lookup
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS
from nightledger.sources.scratch import materialize


def find_linked_clients(histories: DimensionHistories) -> DataFrame:
    """Group clients into connected components by any passport, phone or account they have ever shared.

    The group id is the smallest client id in the component. Empty values do not create links.
    """
    client_versions = histories.all(CLIENTS)
    clients = client_versions.select(F.col("client_id").alias("member")).distinct()
    identifiers = F.explode(
        F.array(
            _add_type_prefix("passport", "passport_num"),
            _add_type_prefix("phone", "phone"),
        )
    )
    identifier_edges = client_versions.select(
        F.col("client_id").alias("member"), identifiers.alias("group")
    )
    account = _add_type_prefix("account", "account_num")
    owner_edges = histories.all(ACCOUNTS).select(
        F.col("client").alias("member"), account.alias("group")
    )
    edges = identifier_edges.unionByName(
        lookup(owner_edges, clients, "member", "left_semi")
    )

    labels = materialize(
        graphs.find_connected_components(
            edges.filter(_strip_type_prefix("group") != "")
        )
    )
    components = labels.groupBy("label").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return clients.join(
        lookup(labels, components, "label", "inner"), "member", "left"
    ).select(
        F.col("member").alias("client_id"),
        F.coalesce("group_id", "member").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_exposed_cards(
    source_cards: DataFrame, histories: DimensionHistories
) -> DataFrame:
    """Return cards reachable from a source card through past or current accounts and owners, with the hop count."""
    account = F.col("account_num").alias("group")
    card_edges = histories.all(CARDS).select(
        _add_type_prefix("card", "card_num").alias("member"), account
    )
    owner_edges = histories.all(ACCOUNTS).select(
        _add_type_prefix("client", "client").alias("member"), account
    )
    sources = source_cards.select(_add_type_prefix("card", "card_num").alias("member"))
    reachable = graphs.find_nearest_sources(
        card_edges.unionByName(owner_edges), sources
    )
    return reachable.filter(F.col("member").startswith("card:")).select(
        _strip_type_prefix("member").alias("card_num"),
        (2 * F.col("steps")).alias("hops"),
        _strip_type_prefix("source").alias("source_card"),
    )


def compute_terminal_risk(
    facts: DataFrame,
    source_cards: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score terminals by personalised PageRank over the card-terminal graph, seeded from the source cards."""
    edges = facts.selectExpr("card_num as member", "terminal as group")
    risk_scores = graphs.compute_personalised_pagerank(
        edges, source_cards.toDF("member"), iterations, damping
    )
    return risk_scores.toDF("terminal", "cards", "risk")


def _add_type_prefix(entity_type: str, col_name: str) -> Column:
    """Prefix a value with its entity type, so identical phone and passport numbers do not collide."""
    return F.concat(F.lit(f"{entity_type}:"), col_name)


def _strip_type_prefix(col_name: str) -> Column:
    return F.substr(col_name, F.instr(col_name, ":") + 1)
