"""Shingle sets and token-combination prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

For a set of ``n`` tokens to match another at similarity ``t``, at most ``n - ceil(t * n)`` of its tokens
can be missing from the other. With all sets in one global order, rarest token first, matching sets
therefore share a token in their prefixes. Frequent tokens have low selectivity, so they are indexed
only in combinations: each token is assigned to class 1, 2 or 3 by frequency and to a group within that
class by hash, and a signature is ``k`` tokens from one group of class ``k``. A group's first ``k - 1``
tokens do not count towards the prefix, which is extended to compensate. This guarantees that matching
sets share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    filter_lists,
    owners,
    sort_lists,
    hash_strings,
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order, and the count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[np.asarray(encoded.indices)]
    word_counts = np.bincount(
        np.asarray(tokens.value_parent_indices().filter(is_word)), minlength=len(texts)
    )

    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    text_idx = owners(shingle_counts)
    start_idx = (
        np.arange(len(text_idx))
        + (lengths_to_offsets(word_counts) - lengths_to_offsets(shingle_counts))[
            text_idx
        ]
    )
    shingles = word_hashes[start_idx]
    text_lengths = word_counts[text_idx]
    for offset in range(1, width):
        extended = combine_hashes(
            shingles, word_hashes.take(start_idx + offset, mode="clip")
        )
        shingles = np.where(offset < text_lengths, extended, shingles)
    is_duplicate = sort_lists(shingles, shingle_counts)
    return filter_lists(shingles, shingle_counts, ~is_duplicate)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter. ``class_limits`` is the maximum document frequency per token class; the last class is unbounded."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def slack(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> tuple[np.ndarray, int]:
        """Return a set's signatures and the maximum token frequency in its prefix.

        ``size`` is the full set size, and ``tokens`` holds only the tokens that also occur in other sets,
        in ascending order. Tokens unique to the set come first in the prefix and need no signature.

        The number of groups grows with the set size, which keeps the number of combinations
        proportional to it. A pair uses the grouping for its smaller set's power-of-two size bucket, so
        a set gets signatures for every bucket that could hold a match no larger than itself.
        """
        order = np.argsort(frequencies, kind="stable")
        tokens, frequencies = tokens[order], frequencies[order]
        num_required = self.slack(size) + 1 - (size - len(tokens))
        exponents = range((size - self.slack(size)).bit_length() - 1, size.bit_length())
        signatures, prefix_lengths = zip(
            *(
                self._combinations(tokens, frequencies, num_required, 2**exponent)
                for exponent in exponents
            )
        )
        return (
            np.unique(np.concatenate(signatures)),
            frequencies[max(prefix_lengths) - 1],
        )

    def _combinations(
        self,
        tokens: np.ndarray,
        frequencies: np.ndarray,
        num_required: int,
        min_size: int,
    ) -> tuple[np.ndarray, int]:
        """Return the signatures and length of the shortest prefix with ``num_required`` counted tokens."""
        num_classes, num_groups = self._classes_and_groups(min_size)
        max_length = num_required + num_groups * _count_prefix_slack(num_classes)
        tokens = tokens[:max_length]
        arity = np.minimum(
            np.searchsorted(self.class_limits, frequencies[:max_length]) + 1,
            num_classes,
        )
        group_ids = arity * num_groups + (tokens % np.uint64(num_groups)).astype(
            np.int64
        )

        group_order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.empty(len(tokens), np.int64)
        rank_in_group[group_order] = np.arange(len(tokens)) - np.searchsorted(
            group_ids[group_order], group_ids[group_order]
        )
        prefix_length = np.flatnonzero(rank_in_group >= arity - 1)[num_required - 1] + 1

        group_order = group_order[group_order < prefix_length]
        tokens = tokens[group_order]
        arity = arity[group_order]
        group_ids = group_ids[group_order]
        group_end = np.searchsorted(group_ids, group_ids, side="right")
        hashes = tokens
        last_idx = np.arange(prefix_length)
        signatures = []
        for combination_size in range(1, arity[-1] + 1):
            is_complete = arity[last_idx] == combination_size
            signatures.append(hashes[is_complete])
            # Extend each incomplete combination with every later token in its group.
            extension_counts = np.where(
                is_complete, 0, group_end[last_idx] - last_idx - 1
            )
            parent_idx = owners(extension_counts)
            last_idx = (
                last_idx[parent_idx]
                + 1
                + np.arange(len(parent_idx))
                - lengths_to_offsets(extension_counts)[parent_idx]
            )
            hashes = combine_hashes(hashes[parent_idx], tokens[last_idx])
        return np.concatenate(signatures), prefix_length

    def _classes_and_groups(self, min_size: int) -> tuple[int, int]:
        """Return the largest class count that leaves enough counted tokens, and one group per standard prefix token."""
        max_uncounted = ceil(self.threshold * min_size) - 1
        num_groups = max(self.slack(min_size), 1)
        feasible_counts = (
            count
            for count in range(1, len(self.class_limits) + 2)
            if num_groups * _count_prefix_slack(count) <= max_uncounted
        )
        return max(feasible_counts), num_groups


def _count_prefix_slack(num_classes: int) -> int:
    """Return the number of tokens that do not count towards a prefix when each class has one group."""
    return num_classes * (num_classes - 1) // 2
