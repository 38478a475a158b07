"""NumPy and Arrow helpers for operators that process batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Compute sequence hashes by combining each prefix hash with the hash of the next element."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    mixed = (prefix_hashes ^ prefix_hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31) + next_hashes


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, for flattened lists with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each flattened list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths)])


def sort_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of the elements that duplicate the previous one in their list."""
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    list_indices = owners(lengths)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[1:] = (values[1:] == values[:-1]) & (
        list_indices[1:] == list_indices[:-1]
    )
    return is_duplicate


def filter_lists(
    values: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements selected by ``mask`` and the new list lengths."""
    return values[mask], np.bincount(owners(lengths)[mask], minlength=len(lengths))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list lengths of an Arrow list array."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of text plus one row, to bound task memory."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(np.asarray(pc.binary_length(batch[text_col]).fill_null(0)))
            // max_bytes
        )
        chunk_starts = np.unique(chunk_ids, return_index=True)[1]
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
