"""Iterative algorithms on a bipartite graph of ``member`` and ``group`` rows, such as card and account.

Members are connected through shared groups. Values propagate from members to groups and back by
aggregation, so a large group is never self-joined or collected into one task. Lineage is truncated
by checkpointing to shared scratch space, so losing an executor costs only the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nightledger.operators.joins import lookup, union_all
from nightledger.sources.scratch import materialize, materialize_with_count

_ITERATIONS_PER_CUT = 5


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``member`` connected to at least one other member.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"):
    every node is replaced by the neighbour with the smallest hash until no edges remain. The graph
    shrinks by a constant fraction per iteration, even if it is one long chain.
    """
    representatives_df = memberships.groupBy("group").agg(
        F.min("member").alias("other")
    )
    star_edges_df = lookup(memberships, representatives_df, "group", "inner")
    edges_df, edge_count = _materialise_edges(star_edges_df)

    mappings = []
    while edge_count:
        node_rank, neighbour_rank = (
            F.struct(
                F.xxhash64(name, F.lit(len(mappings))).alias("hash"),
                F.col(name).alias("node"),
            )
            for name in ("member", "other")
        )
        mapping_df = edges_df.groupBy("member").agg(
            F.min(F.least(node_rank, neighbour_rank))["node"].alias("label")
        )
        mappings.append(mapping_df)
        # Each join relabels one endpoint of every edge and reverses the edge.
        for _ in range(2):
            edges_df = lookup(edges_df, mapping_df, "member", "inner").selectExpr(
                "other as member", "label as other"
            )
        edges_df, edge_count = _materialise_edges(edges_df)

    labels_df = edges_df.toDF("member", "label")
    for mapping_df in reversed(mappings):
        composed_df = lookup(mapping_df, labels_df.toDF("label", "final"), "label")
        labels_df = composed_df.select(
            "member", F.coalesce("final", "label").alias("label")
        )
    return labels_df


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its nearest ``source`` and the distance in ``steps``.

    Members of the same group are one step apart. Ties are broken by the smallest source.
    Uses multi-source breadth-first search: each iteration visits the frontier's groups and carries
    forward only the memberships of unvisited groups. Single-member groups add no paths and are
    filtered out up front.
    """
    memberships = memberships.distinct()
    shared_groups_df = memberships.groupBy("group").count().filter(F.col("count") > 1)
    unvisited_df = lookup(memberships, shared_groups_df, "group", "left_semi")
    frontier_df = sources.selectExpr("member", "member as source").distinct()
    levels = []
    while True:
        # A single table holds both the frontier (with a null group) and the remaining memberships.
        observation = Observation()
        marked_df = lookup(unvisited_df, frontier_df, "member").unionByName(
            frontier_df, allowMissingColumns=True
        )
        is_frontier_edge = F.isnotnull("group") & F.isnotnull("source")
        state_df = materialize(
            marked_df.observe(observation, F.count_if(is_frontier_edge).alias("count"))
        )
        levels.append(
            state_df.filter(F.isnull("group")).select(
                "member", "source", F.lit(len(levels)).alias("steps")
            )
        )
        if not observation.get["count"]:
            return union_all(levels)

        frontier_groups_df = (
            state_df.filter(is_frontier_edge)
            .groupBy("group")
            .agg(F.min("source").alias("source"))
        )
        candidates_df = lookup(
            state_df.filter(F.isnull("source")).drop("source"),
            frontier_groups_df,
            "group",
        )
        frontier_df = (
            candidates_df.filter(F.isnotnull("source"))
            .groupBy("member")
            .agg(F.min("source").alias("source"))
        )
        unvisited_df = candidates_df.filter(F.isnull("source")).drop("source")


def compute_personalised_pagerank(
    memberships: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``group`` with its ``members`` count and personalised PageRank ``weight``.

    The sources share an initial weight of 1. In each iteration, members split their weight equally
    among their groups, and groups among their members. A member's new weight is ``damping`` times
    the weight received plus ``1 - damping`` times its initial weight.
    """
    sources, source_count = materialize_with_count(sources.select("member").distinct())
    seeds_df = sources.withColumn("seed", F.lit(1 / max(source_count, 1)))
    edges_df = materialize(
        lookup(memberships.distinct(), seeds_df, "member").fillna({"seed": 0.0})
    )

    member_contribs_df = edges_df.groupBy("member").agg(
        (F.max("seed") / F.count("*")).alias("share")
    )
    for iteration in range(1, iterations + 1):
        contribs_by_group = lookup(
            edges_df, member_contribs_df, "member", "inner"
        ).groupBy("group")
        groups_df = contribs_by_group.agg(
            F.count("*").alias("members"), F.sum("share").alias("weight")
        )
        if iteration % _ITERATIONS_PER_CUT == 0 and iteration < iterations:
            groups_df = materialize(groups_df)
        group_contribs_df = lookup(
            edges_df,
            groups_df.selectExpr("group", "weight / members as share"),
            "group",
            "inner",
        )
        weight = (1 - damping) * F.max("seed") + damping * F.sum("share")
        member_contribs_df = group_contribs_df.groupBy("member").agg(
            (weight / F.count("*")).alias("share")
        )
    return groups_df


def _materialise_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct edges in both directions, without self-loops, and return them with their count."""
    both_directions = F.stack(F.lit(2), "member", "other", "other", "member").alias(
        "member", "other"
    )
    return materialize_with_count(
        edges_df.filter(F.col("member") != F.col("other"))
        .select(both_directions)
        .distinct()
    )
