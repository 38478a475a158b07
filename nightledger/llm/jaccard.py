"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

1. **Count.** Documents are partitioned into blocks. Each block pre-aggregates its shingle counts and
   gets the global totals back, so a frequent shingle is shuffled only once per block.
2. **Index.** Each set gets the signatures of its token-combination prefix (see ``prefixes``). Sets of
   equal size that differ only in globally unique shingles, such as copies or filled-in templates,
   have the same links. They are collapsed into one *profile*.
3. **Verify.** Each profile is assigned to a size-bounded *cell* under its most frequent signature. Cells
   that share a signature are paired into a *tile*, where their sets are intersected. Two profiles are
   therefore compared at most once, and a large cluster of near duplicates is spread over many tasks.
   A tile returns link counts and a spanning forest rather than the matching pairs.
4. **Connect.** The spanning forests are merged into connected components.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    owners,
    to_list_array,
)
from nightledger.llm.documents import select_rows_by_key, document_key
from nightledger.llm.prefixes import PrefixScheme, build_shingle_sets
from nightledger.llm.repeats import assign_blocks
from nightledger.operators.graphs import find_connected_components
from nightledger.operators.joins import salted_lookup
from nightledger.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_count,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
CLASS_LIMITS = (32, 1024)

BLOCK_BYTES = 2**22
CELL_SHINGLES = 2**18

# Per-row overhead used to size blocks, and the minimum shingle count per set used to size cells.
_ROW_BYTES, _LEAST_SHINGLES = 64, 256
_MATRIX_COLUMNS = 4096
# Approximate maximum number of nodes in one row of a signature's posting list.
_BUNDLE_NODES = 2**16


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if there are fewer. Two rows
    are linked if the Jaccard similarity of their sets is at least ``threshold``. ``n_links`` counts a
    row's links, and ``component_id`` is the smallest ``doc_id`` in its connected component.
    The remaining parameters only tune how the work is partitioned and never affect the result.

    Null or blank text has an empty set and no links. Duplicate rows are linked like any other
    copies. ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    clusters = _build_clusters(
        documents,
        shingle_words,
        _build_prefix_scheme(threshold, class_limits),
        block_bytes,
        cell_shingles,
    )
    return clusters.selectExpr(
        "key.doc_id", "size as n_shingles", "leader.doc_id as component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each component of ``cluster_near_duplicates``.

    Documents without words are all kept. Rows with the same ``doc_id`` and ``text`` are kept at most once.
    """
    clusters = _build_clusters(
        documents,
        shingle_words,
        _build_prefix_scheme(threshold, CLASS_LIMITS),
        BLOCK_BYTES,
        CELL_SHINGLES,
    )
    copies = (F.col("key") == F.col("leader")).cast("int").alias("copies")
    return select_rows_by_key(
        documents, clusters.groupBy("key", copies).count(), document_key()
    )


def _build_prefix_scheme(
    threshold: float, class_limits: tuple[int, ...]
) -> PrefixScheme:
    fraction = Fraction(threshold).limit_denominator(10**6)
    if not 0 < fraction <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return PrefixScheme(fraction, tuple(sorted(class_limits)))


def _build_clusters(
    documents: DataFrame,
    shingle_words: int,
    scheme: PrefixScheme,
    block_bytes: int,
    cell_shingles: int,
) -> DataFrame:
    """Return each row's ``key``, set ``size``, ``n_links`` and ``leader``, the key that represents its component."""
    with freeing_shuffles(documents.sparkSession):
        shingle_sets = materialize(
            _build_shingle_index(documents, shingle_words, scheme, block_bytes)
        )
        profiles, num_profiles = materialize_with_count(
            _get_distinct_profiles(shingle_sets)
        )
        links = materialize(
            _verify_candidates(
                shingle_sets,
                _build_candidate_tiles(profiles, num_profiles, cell_shingles),
                scheme.threshold,
            )
        )
    return _assign_components(shingle_sets, profiles, links, scheme.threshold)


def _get_distinct_profiles(shingle_sets: DataFrame) -> DataFrame:
    profiled_sets = shingle_sets.filter(F.isnotnull("profile"))
    profiles = profiled_sets.groupBy("profile", "size", "shared").agg(
        F.count("*").alias("members"),
        F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias("first"),
        # A prefix whose tokens occur only in the profile's own members cannot match another profile.
        F.when(F.max("reach") > F.count("*"), F.any_value("signatures", True)).alias(
            "signatures"
        ),
    )
    # A compact ID to shuffle with each signature. It is stable once materialized.
    return profiles.withColumn("node", F.monotonically_increasing_id())


def _assign_components(
    shingle_sets: DataFrame, profiles: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    labels = find_connected_components(
        links.selectExpr("node as member", "root as group")
    ).toDF("node", "label")
    external_links = links.groupBy("node").agg(F.sum("links").alias("outward"))
    profiles = profiles.join(external_links, "node", "left").join(
        labels, "node", "left"
    )
    members_match = _meets_threshold(F.col("shared"), 2 * F.col("size"), threshold)
    n_links = F.zeroifnull("outward") + F.when(
        members_match, F.col("members") - 1
    ).otherwise(0)
    linked_profiles = profiles.withColumns(
        {"label": F.coalesce("label", "node"), "n_links": n_links}
    )
    linked_profiles = materialize(
        linked_profiles.filter(F.col("n_links") > 0).select(
            "profile", "first", "label", "n_links"
        )
    )

    leaders = linked_profiles.groupBy("label").agg(
        F.min("first")["key"].alias("leader")
    )
    linked_profiles = salted_lookup(
        linked_profiles, leaders, "label", "profile"
    ).select("profile", "n_links", "leader")
    rows = salted_lookup(
        shingle_sets.select("key", "size", "profile"), linked_profiles, "profile", "key"
    )
    return rows.selectExpr(
        "key",
        "size",
        "zeroifnull(n_links) as n_links",
        "coalesce(leader, key) as leader",
    )


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets' Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _build_shingle_index(
    documents: DataFrame, shingle_words: int, scheme: PrefixScheme, block_bytes: int
) -> DataFrame:
    """Return one index row per document; see ``_index_block``. The texts are shuffled once and read twice."""
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    texts = assign_blocks(
        documents.select(document_key(), "text"), "key", "block", num_blocks
    )

    def count_block(block: pa.Table) -> pa.Table:
        shingles, _ = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
        counter_ids, counts = np.unique(
            _get_counter_ids(shingles, num_blocks), return_counts=True
        )
        partition_ids, lengths = np.unique(counter_ids >> 32, return_counts=True)
        return pa.table(
            {
                "part": partition_ids,
                "sender": np.full(
                    len(partition_ids), block["block"][0].as_py(), np.int32
                ),
                "counters": to_list_array(counter_ids.astype(np.int32), lengths),
                "counts": to_list_array(counts.astype(np.int32), lengths),
            }
        )

    def index_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(
            block["text"].combine_chunks(), shingle_words
        )
        _, counter_indices = np.unique(
            _get_counter_ids(shingles, num_blocks), return_inverse=True
        )
        frequencies = from_list_array(totals.sort_by("part")["totals"])[0][
            counter_indices
        ]
        return _index_block(shingles, frequencies, sizes, scheme).append_column(
            "key", block["key"]
        )

    # ``sender`` must have the same type as ``block``, or the cogroup keys hash to different partitions.
    counts = texts.groupBy("block").applyInArrow(
        count_block, "part long, sender int, counters array<int>, counts array<int>"
    )
    totals = counts.groupBy("part").applyInArrow(
        _sum_counts, "part long, sender int, totals array<int>"
    )
    schema = "size long, shared long, profile binary, tokens binary, signatures array<long>, reach long"
    schema = StructType.fromDDL(schema).add(texts.schema["key"])
    return (
        texts.groupBy("block")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(index_block, schema)
    )


def _get_counter_ids(shingles: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each shingle to a counter ID: the partition in the high 32 bits, the counter within it in the low 32.

    Rare collisions overestimate a shingle's frequency. This changes its position in the token order,
    but does so consistently for all sets, so no links are lost.
    """
    return (
        (shingles >> 32) % np.uint64(num_partitions) << 32
        | shingles & np.uint64(2**32 - 1)
    ).astype(np.int64)


def _sum_counts(part: pa.Table) -> pa.Table:
    """Return the global totals for each block's counters, preserving the block's counter order."""
    counter_ids, lengths = from_list_array(part["counters"])
    _, counter_indices = np.unique(counter_ids, return_inverse=True)
    totals = np.minimum(
        np.bincount(counter_indices, from_list_array(part["counts"])[0]), 2**31 - 1
    ).astype(np.int32)
    return pa.table(
        {
            "part": part["part"],
            "sender": part["sender"],
            "totals": to_list_array(totals[counter_indices], lengths),
        }
    )


def _index_block(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    scheme: PrefixScheme,
) -> pa.Table:
    """Return each set's ``size``, ``shared`` token count and ``profile`` (null if too few tokens are shared).

    The first set of each profile in the block also carries the shared ``tokens``, its ``signatures``
    and ``reach``, the maximum token frequency in its prefix.
    """
    is_shared = frequencies > 1
    shared_counts = np.bincount(owners(sizes)[is_shared], minlength=len(sizes))
    shingles = shingles[is_shared]
    frequencies = frequencies[is_shared]
    offsets = lengths_to_offsets(shared_counts)
    profiles, tokens, signatures, max_frequencies = (
        [None] * len(sizes) for _ in range(4)
    )
    seen = set()
    for row in np.flatnonzero(
        (shared_counts > 0) & (sizes - shared_counts <= scheme.slack(sizes))
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        size = int(sizes[row])
        profiles[row] = xxhash.xxh3_128_digest(shingles[row_slice], seed=size)
        if profiles[row] not in seen:
            seen.add(profiles[row])
            row_signatures, max_frequencies[row] = scheme.signatures(
                shingles[row_slice], frequencies[row_slice], size
            )
            tokens[row], signatures[row] = shingles[
                row_slice
            ].tobytes(), row_signatures.view(np.int64)
    return pa.table(
        {
            "size": sizes,
            "shared": shared_counts,
            "profile": pa.array(profiles, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
            "reach": pa.array(max_frequencies, pa.int64()),
        }
    )


def _build_candidate_tiles(
    profiles: DataFrame, count: int, cell_shingles: int
) -> DataFrame:
    """Return the profiles that share a signature, with one row per ``tile`` that includes their ``cell``.

    ``count`` is the total number of profiles. Near duplicates share most of their signatures, so each
    signature's postings are joined in bundles, and identical cell sets are deduplicated before pairing.
    """
    postings = profiles.select("node", F.explode("signatures").alias("signature"))
    bundle = F.pmod(F.xxhash64("node"), count // _BUNDLE_NODES + 1).alias("bundle")
    bundles = materialize(
        postings.groupBy("signature", bundle).agg(F.collect_list("node").alias("nodes"))
    )
    signature_counts = bundles.groupBy("signature").agg(
        F.sum(F.size("nodes")).alias("count")
    )
    signature_counts = materialize(signature_counts.filter(F.col("count") > 1))
    anchor = F.max(F.struct("count", "signature"))["signature"].alias("anchor")
    shared_postings = salted_lookup(
        bundles,
        signature_counts,
        "signature",
        "bundle",
        "inner",
        counts=signature_counts,
    )
    shared_postings = shared_postings.withColumn("node", F.explode("nodes"))
    node_anchors = shared_postings.groupBy("node").agg(
        anchor, F.collect_list("signature").alias("signatures")
    )
    candidates = materialize(
        node_anchors.join(profiles.drop("first", "signatures"), "node")
    )

    shingle_load = F.sum(F.greatest("shared", F.lit(_LEAST_SHINGLES)))
    cell_counts = candidates.groupBy("anchor").agg(
        F.ceil(shingle_load / cell_shingles).alias("cells")
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("profile"), "cells"))
    cell_assignments = materialize(
        salted_lookup(candidates, cell_counts, "anchor", "node", "inner").withColumn(
            "cell", cell
        )
    )

    by_signature = cell_assignments.select(
        "cell", F.explode("signatures").alias("signature")
    ).groupBy("signature")
    cell_sets = (
        by_signature.agg(F.sort_array(F.collect_set("cell")).alias("circle"))
        .select("circle")
        .distinct()
    )
    cell_pairs = cell_sets.withColumn("cell", F.explode("circle")).select(
        "cell", F.explode("circle").alias("other")
    )
    tile = F.struct(
        F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high")
    )
    tiles = cell_pairs.select("cell", tile.alias("tile")).distinct()
    return salted_lookup(
        cell_assignments.drop("signatures"), tiles, "cell", "node", "inner"
    )


def _verify_candidates(
    shingle_sets: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return, per tile, each linked ``node``, its number of document ``links`` and its spanning tree's ``root``."""
    tokens = (
        shingle_sets.filter(F.isnotnull("tokens"))
        .select("profile", "tokens")
        .dropDuplicates(["profile"])
    )
    rows = tiles.join(tokens, "profile").select(
        "tile.*", "cell", "node", "size", "members", "tokens"
    )
    return rows.groupBy("low", "high").applyInArrow(
        lambda tile: _verify_tile(tile, threshold), "node long, links long, root long"
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, cells, sizes, member_counts = (
        np.asarray(tile[name]) for name in ("node", "cell", "size", "members")
    )
    left, right = (
        np.flatnonzero(cells == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = _count_intersections(
        [np.frombuffer(tokens, np.uint64) for tokens in tile["tokens"].to_pylist()],
        left,
        right,
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right], threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    link_counts = adjacency @ member_counts
    roots = np.full(len(tile), -1)
    for start in np.flatnonzero(link_counts):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "links": link_counts[linked_rows],
            "root": nodes[roots[linked_rows]],
        }
    )


def _count_intersections(
    token_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying binary incidence matrices."""
    vocabulary, col_indices = np.unique(np.concatenate(token_sets), return_inverse=True)
    row_indices = owners(np.array([len(tokens) for tokens in token_sets]))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        in_batch = (col_indices >= start) & (col_indices < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(token_sets), min(_MATRIX_COLUMNS, len(vocabulary) - start)), np.float32
        )
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
