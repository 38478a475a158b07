"""Hashed features for text classification: the words, stems and bigrams in a text, and whether each one repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import (
    combine_hashes,
    filter_lists,
    from_list_array,
    owners,
    sort_lists,
    hash_strings,
    to_list_array,
)

# Word prefixes of these lengths act as stems, so that inflected forms share features.
STEM_LENGTHS = range(4, 9)

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_PREFILTER_BITS = 22


class FeatureSet:
    """A sorted array of feature hashes with fast, vectorised lookups."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def may_hold(self, features: np.ndarray) -> np.ndarray:
        """Test approximate membership using the high bits, which a feature shares with its repeat feature."""
        bitmap = np.zeros(2**_PREFILTER_BITS, bool)
        bitmap[self.hashes >> 64 - _PREFILTER_BITS] = True
        return bitmap[features >> 64 - _PREFILTER_BITS]

    def holds(self, features: np.ndarray) -> np.ndarray:
        mask = self.may_hold(features)
        mask[mask] = (
            self.hashes.take(self.places(features[mask]), mode="clip") == features[mask]
        )
        return mask

    def places(self, features: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hashes, features)


def extract_text_features(
    texts: pa.Array, feature_set: FeatureSet | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes, flattened and optionally limited to ``feature_set``, and per-text counts.

    A feature that occurs more than once in a text also yields a repeat feature: the same hash with its lowest bit set.
    """
    vocabulary, word_ids, text_ids = _dictionary_encode_words(texts)
    word_hashes = hash_strings(vocabulary)
    lengths = np.asarray(pc.utf8_length(vocabulary))

    unigrams = np.stack(
        [word_hashes, *(_hash_stems(vocabulary, length) for length in STEM_LENGTHS)],
        axis=1,
    )
    unigram_mask = lengths[:, None] >= [1, *STEM_LENGTHS]
    bigrams = combine_hashes(word_hashes[word_ids[:-1]], word_hashes[word_ids[1:]])
    bigram_mask = text_ids[:-1] == text_ids[1:]
    if feature_set is not None:
        unigram_mask &= feature_set.may_hold(unigrams)
        bigram_mask &= feature_set.may_hold(bigrams)

    word_features, counts = from_list_array(
        to_list_array(unigrams[unigram_mask], unigram_mask.sum(axis=1)).take(word_ids)
    )
    feature_text_ids = np.concatenate(
        [np.repeat(text_ids, counts), text_ids[1:][bigram_mask]]
    )
    features = np.concatenate([word_features, bigrams[bigram_mask]])[
        np.argsort(feature_text_ids, kind="stable")
    ] & ~np.uint64(1)
    counts = np.bincount(feature_text_ids, minlength=len(texts))
    features |= sort_lists(features, counts)
    keep = ~sort_lists(features, counts)
    return filter_lists(
        features,
        counts,
        keep if feature_set is None else keep & feature_set.holds(features),
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, and the vocabulary index and text index of each word occurrence."""
    # Split on whitespace first (fast), so that the slow regex split on punctuation runs only on distinct tokens.
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_tokens = tokens.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), _WORD_SEPARATOR_PATTERN
    )
    is_word = pc.not_equal(parts.flatten(), "")
    encoded_words = parts.flatten().filter(is_word).dictionary_encode()
    words_per_token = np.bincount(
        np.asarray(parts.value_parent_indices().filter(is_word)), minlength=len(parts)
    )
    word_ids, counts = from_list_array(
        to_list_array(np.asarray(encoded_words.indices), words_per_token).take(
            encoded_tokens.indices
        )
    )
    return (
        encoded_words.dictionary,
        word_ids,
        np.repeat(owners(np.asarray(tokens.value_lengths())), counts),
    )


def _hash_stems(words: pa.Array, length: int) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
    return combine_hashes(hash_strings(stems.dictionary), np.uint64(length))[
        np.asarray(stems.indices)
    ]
