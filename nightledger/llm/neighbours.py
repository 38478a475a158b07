"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, "RaBitQ").

Each vector is centred on the centroid, normalized and randomly rotated, then quantised to its sign
bits. With three correction scalars, these bits give an unbiased estimate of any inner product and
an error bound. A vector is reranked at full precision only if its estimate plus that bound could
place it in the query's top k.

Queries and codes are both partitioned into blocks of bounded size, and each pair of query block and
code block is processed in its own task. Duplicate vectors and duplicate ids do not skew the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from nightledger.llm.arrays import from_list_array
from nightledger.llm.repeats import assign_blocks
from nightledger.sources.scratch import materialize_with_count

_MAX_ESTIMATES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser with a centroid (``centre``) and a ``rotation`` with orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to rows of doubles, truncated or zero-padded to the centroid's dimension."""
        values, lengths = from_list_array(vectors)
        padded = np.zeros((len(lengths), lengths.max(initial=len(self.centre))))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        return padded[:, : len(self.centre)]

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized, rotated residuals and each vector's distance from the centroid."""
        residuals = vectors - self.centre
        distances = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(distances > 0, distances, 1)[:, None] @ self.rotation,
            distances,
        )

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the bit-packed ``code``, debiasing ``scale``, error factor ``spread`` and centroid term ``shift``."""
        directions, distances = self.directions(vectors)
        num_bits = self.rotation.shape[1]
        cosine = np.where(
            distances > 0, np.abs(directions).sum(axis=1) / np.sqrt(num_bits), 1
        )
        return {
            "code": pa.array(
                [code.tobytes() for code in np.packbits(directions > 0, axis=1)],
                pa.binary(),
            ),
            "scale": distances / cosine / np.sqrt(num_bits),
            "spread": distances
            * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (num_bits - 1)),
            "shift": (vectors - self.centre) @ self.centre,
        }


@dataclass(frozen=True)
class BinaryIndex:
    """Quantised vector index. ``codes`` has ``size`` rows of ``vec_id``, ``embedding`` and the ``Quantiser.encode`` columns."""

    quantiser: Quantiser
    codes: DataFrame
    size: int


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and the components are finite and not all zero."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors_df.select("vec_id", "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )


def build_index(
    vectors_df: DataFrame, min_bits: int = 256, seed: int = 0
) -> BinaryIndex:
    """Encode every valid vector using one bit per dimension and at least ``min_bits`` bits.

    Shorter vectors are zero-padded to the length of the longest.
    """
    vectors_df = filter_valid_vectors(vectors_df)
    components_df = vectors_df.select(
        F.posexplode("embedding").alias("dimension", "value")
    )
    means = dict(
        components_df.groupBy("dimension").agg(F.avg("value").cast("float")).collect()
    )
    centroid = np.array([means[dimension] for dimension in range(len(means))])
    num_bits = 64 * ceil(max(len(centroid), min_bits, 1) / 64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, len(centroid)))
    )
    quantiser = Quantiser(centroid, rotation.T)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = quantiser.encode(quantiser.matrix(batch["embedding"]))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **encoded}
            )

    schema = f"{vectors_df.schema.toDDL()}, code binary, scale double, spread double, shift double"
    return BinaryIndex(
        quantiser,
        *materialize_with_count(vectors_df.mapInArrow(encode_batches, schema)),
    )


def search(
    index: BinaryIndex,
    queries_df: DataFrame,
    count: int,
    confidence: float = 2.5,
    query_block: int = 8192,
    code_block: int = 16384,
) -> DataFrame:
    """Return each query's ``count`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors, summed sequentially in double precision.
    Ties are broken by the smaller ``vec_id``. The error bound is ``confidence`` standard deviations;
    at 2.5, a borderline neighbour is missed less than 1% of the time.

    Queries have a ``vec_id`` and an ``embedding``. Invalid queries return no rows, and a query never
    matches a vector with its own id. If there are fewer than ``count`` candidates, all are returned.
    Duplicate vectors are separate candidates; queries with the same id share one result list.
    """
    queries_df = filter_valid_vectors(queries_df).distinct()
    num_code_blocks = max(ceil(index.size / code_block), 1)
    min_query_blocks = (
        queries_df.sparkSession.sparkContext.defaultParallelism / num_code_blocks
    )
    num_query_blocks = ceil(max(queries_df.count() / query_block, min_query_blocks))

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        return (
            assign_blocks(df, "vec_id", block_col, num_blocks)
            .withColumn(other_col, other_block_ids)
            .groupBy("query_block", "code_block")
        )

    quantiser = index.quantiser
    id_type = index.codes.schema["vec_id"].dataType.simpleString()
    grouped_queries = group_by_block_pair(
        queries_df, "query_block", num_query_blocks, "code_block", num_code_blocks
    )
    grouped_codes = group_by_block_pair(
        index.codes, "code_block", num_code_blocks, "query_block", num_query_blocks
    )
    candidates_df = grouped_queries.cogroup(grouped_codes).applyInArrow(
        lambda queries, codes: _search_block(
            quantiser, queries, codes, count, confidence
        ),
        f"query_id {id_type}, vec_id {id_type}, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= count)


class InnerProductEstimator:
    """Estimates inner products against a block of codes without reading the original vectors."""

    def __init__(self, quantiser: Quantiser, codes: pa.Table):
        packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        self._signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        self._scale, self._spread, self._shift = (
            np.asarray(codes[name]) for name in ("scale", "spread", "shift")
        )
        self._quantiser = quantiser

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimates, one row per query, and upper bounds on their standard deviations."""
        directions, distances = self._quantiser.directions(queries)
        estimates = (directions.astype(np.float32) @ self._signs.T) * np.outer(
            distances, self._scale
        )
        estimates += self._shift + (queries @ self._quantiser.centre)[:, None]
        return estimates, np.outer(distances, self._spread)


def _search_block(
    quantiser: Quantiser,
    queries: pa.Table,
    codes: pa.Table,
    count: int,
    confidence: float,
) -> pa.Table:
    empty_idx = np.empty(0, np.int64)
    results = [(empty_idx, empty_idx, np.empty(0))]
    codes = codes.sort_by("vec_id")
    if len(queries) and len(codes):
        results += _find_top_k(
            quantiser, queries, codes, min(count, len(codes)), confidence
        )
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
    columns = [
        queries["vec_id"].take(query_idx),
        codes["vec_id"].take(candidate_idx),
        scores,
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _find_top_k(
    quantiser: Quantiser,
    queries: pa.Table,
    codes: pa.Table,
    count: int,
    confidence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query row indices, top-k code row indices and scores, one batch of queries at a time."""
    estimator = InnerProductEstimator(quantiser, codes)
    query_vectors = quantiser.matrix(queries["embedding"])
    vectors = quantiser.matrix(codes["embedding"])
    query_ids, code_ids = (
        np.asarray(pc.index_in(table["vec_id"], codes["vec_id"]).fill_null(-1))
        for table in (queries, codes)
    )
    components = np.ascontiguousarray(vectors.T)
    batch_size = max(_MAX_ESTIMATES_PER_BATCH // len(codes), 1)
    for start in range(0, len(queries), batch_size):
        batch = query_vectors[start : start + batch_size]
        is_not_self = query_ids[start : start + batch_size, None] != code_ids
        estimates, stddevs = estimator(batch)

        # The lowest exact score among the estimated top k is the pruning threshold for the other vectors.
        approx_top_k = np.argpartition(
            np.where(is_not_self, -estimates, np.inf), count - 1, axis=1
        )[:, :count]
        row_idx = np.arange(len(batch))[:, None]
        thresholds = _compute_exact_scores(
            batch, components, row_idx, approx_top_k
        ).min(axis=1, keepdims=True)
        rerank_mask = estimates + confidence * stddevs >= thresholds
        rerank_mask[row_idx, approx_top_k] = True

        query_idx, candidate_idx = np.nonzero(rerank_mask & is_not_self)
        scores = _compute_exact_scores(batch, components, query_idx, candidate_idx)
        shortlist = np.flatnonzero(scores >= thresholds[query_idx, 0])
        ranked = shortlist[np.lexsort((-scores[shortlist], query_idx[shortlist]))]
        top_k = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < count
        ]
        yield query_idx[top_k] + start, candidate_idx[top_k], scores[top_k]


def _compute_exact_scores(
    queries: np.ndarray,
    components: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products. The summation order is fixed so that equal vectors score equally in any block."""
    scores = np.zeros(candidate_idx.shape)
    for query_values, vector_values in zip(queries.T, components):
        scores += query_values[query_idx] * vector_values[candidate_idx]
    return scores
