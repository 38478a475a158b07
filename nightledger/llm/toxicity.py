"""A toxicity classifier with counterfactual logit pairing (Garg, Perot, Limtiaco, Taly, Chi and Beutel).

Identity terms appear more often in insults than in neutral text, so a naive classifier learns that
the terms themselves are toxic. To counter this, each labelled sentence with an identity term is paired
with a copy that uses a different term, and the squared difference of their logits is added to the loss.

The model is a logistic regression on binary word, stem and bigram features. Its weights are sparse
and non-negative, so no amount of benign text can mask an insult or accumulate into a toxic score.
Sampling, feature selection and pair generation run in Spark; only the sample's selected features are
collected to the driver for fitting. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    owners,
    split_batches_by_bytes,
    to_list_array,
)
from nightledger.llm.documents import sample_for_training
from nightledger.llm.expressions import null_to_empty
from nightledger.llm.word_features import FeatureSet, extract_text_features
from nightledger.operators.joins import union_all
from nightledger.sources.scratch import materialize

THRESHOLD = 0.3

# Neutral identity terms covering sexual orientation, gender, origin, religion, age and disability.
IDENTITY_TERMS = """
lesbian lesbians gay gays bisexual transgender trans queer homosexual heterosexual straight nonbinary
woman women man men female male
african american arab asian black chinese european hispanic indian japanese latina latino mexican white
immigrant immigrants refugee refugees
atheist atheists buddhist buddhists catholic catholics christian christians hindu hindus jew jewish jews
muslim muslims protestant sikh sikhs
elderly teenage blind deaf disabled autistic
""".split()

_SWEEPS, _NEW_FEATURES_PER_SWEEP = 40, 500


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and regularisation strengths, the latter in units of one document's loss.

    Training uses at most ``texts_per_label`` texts per label, ``features`` features and ``pairs``
    counterfactual pairs. Each sentence gets ``swaps`` identity term substitutions.
    """

    texts_per_label: int = 15_000
    features: int = 20_000
    pairs: int = 100_000
    swaps: int = 4
    identity_terms: Sequence[str] = tuple(IDENTITY_TERMS)
    pairing_penalty: float = 1.0
    absolute_penalty: float = 0.1
    squared_penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureSet
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
        features = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for batch in split_batches_by_bytes(
                pa.table({"text": texts}).to_batches(), "text"
            ):
                hashes, counts = extract_text_features(batch["text"], features)
                logits.append(
                    bias
                    + np.bincount(
                        owners(counts), weights[features.places(hashes)], len(batch)
                    )
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks, by ``doc_id``, as ``toxic`` (1) or non-toxic (0).

    Null labels, other label values and labels with no matching document are ignored. Duplicate labels
    count once. Identical texts form one example, which is toxic if any of them is labelled toxic.
    Without toxic examples, the model classifies nothing as toxic.
    """
    examples, class_weights = _sample_examples(
        documents, labels, config.texts_per_label
    )
    features = _select_features(examples, config.features)
    example_table = (
        _featurise_rows(examples, features, "text").toArrow().sort_by("order")
    )
    pairs = sample_for_training(
        materialize(build_counterfactual_pairs(examples, config)), "order", config.pairs
    )
    pair_table = (
        _featurise_rows(pairs, features, "sentence", "swapped")
        .toArrow()
        .sort_by("order")
    )

    y = np.asarray(example_table["toxic"])
    weights, bias = _fit_logistic_regression(
        example_table["text"],
        y,
        class_weights[y],
        pair_table,
        len(features.hashes),
        config,
    )
    return ToxicityModel(
        FeatureSet(features.hashes[weights > 0]), weights[weights > 0], bias
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns and duplicates."""
    return documents.filter(model.score("text") < threshold)


def build_counterfactual_pairs(
    examples: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with ``swapped`` versions using another term."""
    terms = [term.lower() for term in config.identity_terms]
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, terms)) or '(?!)'})\b"
    # Prefilter with a set lookup per word, which is much cheaper than trying every term at every position.
    first_words = sorted({re.split(r"\W", term)[0] for term in terms})
    may_contain_term = F.exists(
        F.split(F.lower("text"), r"(?U)\W+"), lambda word: word.isin(first_words)
    )

    sentences = examples.filter(may_contain_term).select(
        F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence")
    )
    sentences = sentences.filter(F.col("sentence").rlike(term_pattern)).distinct()
    swap_hashes = F.transform(
        F.sequence(F.lit(1), F.lit(config.swaps)),
        lambda swap: F.xxhash64("sentence", swap),
    )
    replacement = F.lit(terms).cast("array<string>")[
        F.pmod("order", max(len(terms), 1)).cast("int")
    ]
    pairs = sentences.withColumn("order", F.explode(swap_hashes))
    return pairs.withColumn(
        "swapped", F.regexp_replace("sentence", F.lit(term_pattern), replacement)
    ).filter("swapped != sentence")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample with ``text`` and ``toxic``, and each label's weight (its inverse sampling rate)."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    labels = materialize(
        labels.distinct().join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = {0: 0, 1: 0} | dict(labels.groupBy("toxic").count().collect())
    sample = union_all(
        sample_for_training(
            labels.filter(F.col("toxic") == label),
            "doc_id",
            max_per_label,
            label_counts[label],
        )
        for label in (0, 1)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("order", F.xxhash64("text"))
    )
    return materialize(examples), np.array(
        [max(label_counts[label] / max_per_label, 1) for label in (0, 1)]
    )


def _select_features(examples: DataFrame, max_features: int) -> FeatureSet:
    """Select the top features by z-score among those over twice as frequent in toxic texts as in non-toxic ones."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            features, counts = extract_text_features(batch["text"])
            unique_features, inverse, doc_freq = np.unique(
                features, return_inverse=True, return_counts=True
            )
            toxic_freq = np.bincount(
                inverse, np.repeat(np.asarray(batch["toxic"]), counts)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "feature": unique_features.view(np.int64),
                    "texts": doc_freq,
                    "toxic": toxic_freq,
                }
            )

    label_counts = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    counts = examples.select("text", "toxic").mapInArrow(
        count_features, "feature long, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    toxic_rate = toxic_freq / max(label_counts[1], 1)
    clean_rate = (doc_freq - toxic_freq) / max(label_counts[0], 1)
    z_score = (toxic_rate - clean_rate) * F.sqrt(
        label_counts[0] * label_counts[1] / doc_freq
    )
    # Correct for multiple comparisons: more texts yield more features, and so larger z-scores by chance.
    min_z_score = 1 + sqrt(2 * log(1 + label_counts[0] + label_counts[1]))
    significant = counts.filter(
        (toxic_freq > 1) & (toxic_rate > 2 * clean_rate) & (z_score >= min_z_score)
    )
    top_features = significant.orderBy(z_score.desc(), "feature").limit(max_features)
    return FeatureSet(
        np.sort(np.asarray(top_features.toArrow()["feature"]).view(np.uint64))
    )


def _featurise_rows(
    rows: DataFrame, features: FeatureSet, *text_cols: str
) -> DataFrame:
    """Replace each of the text columns with an array of its feature indices."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, text_cols[0]):
            for name in text_cols:
                hashes, counts = extract_text_features(batch[name], features)
                indices = to_list_array(
                    features.places(hashes).astype(np.int32), counts
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, indices
                )
            yield batch

    return rows.mapInArrow(
        encode,
        rows.withColumns(
            {name: F.array(F.lit(None).cast("int")) for name in text_cols}
        ).schema,
    )


def _fit_logistic_regression(
    texts: pa.ChunkedArray,
    y: np.ndarray,
    sample_weights: np.ndarray,
    pairs: pa.Table,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent with Newton steps, activating the steepest features first."""
    text_index = _InvertedIndex(texts, num_features)
    sentence_index = _InvertedIndex(pairs["sentence"], num_features)
    swapped_index = _InvertedIndex(pairs["swapped"], num_features)
    weights = np.zeros(num_features)
    logit_diffs = np.zeros(len(pairs))
    # A pseudo-example with no features and a soft label of 0.1 keeps the bias finite when a class is missing.
    y, sample_weights = np.append(y, 0.1), np.append(sample_weights, 1)
    logits = np.full(len(y), np.log((sample_weights @ y) / (sample_weights @ (1 - y))))
    pairing_coef = 2 * config.pairing_penalty
    l2_coef = 2 * config.squared_penalty

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = _sigmoid(logits[rows])
        return sample_weights[rows] @ (probs - y[rows]), sample_weights[rows] @ (
            probs * (1 - probs)
        )

    for _ in range(_SWEEPS):
        gradients = (
            text_index.sums(sample_weights * (_sigmoid(logits) - y))
            + config.absolute_penalty
        )
        gradients += pairing_coef * (
            sentence_index.sums(logit_diffs) - swapped_index.sums(logit_diffs)
        )
        ranked = np.argsort(gradients, kind="stable")
        new_features = ranked[(gradients[ranked] < 0) & (weights[ranked] == 0)][
            :_NEW_FEATURES_PER_SWEEP
        ]
        for feature in [*np.flatnonzero(weights), *new_features]:
            rows, sentence_rows, swapped_rows = (
                text_index[feature],
                sentence_index[feature],
                swapped_index[feature],
            )
            gradient, hessian = compute_derivatives(rows)
            gradient += (
                pairing_coef
                * (logit_diffs[sentence_rows].sum() - logit_diffs[swapped_rows].sum())
                + l2_coef * weights[feature]
            )
            hessian += (
                pairing_coef
                * len(np.setxor1d(sentence_rows, swapped_rows, assume_unique=True))
                + l2_coef
            )
            step = max(
                _newton_step(gradient + config.absolute_penalty, hessian),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
            logit_diffs[sentence_rows] += step
            logit_diffs[swapped_rows] -= step
        logits += _newton_step(*compute_derivatives(slice(None)))
    return weights, float(logits[-1])


class _InvertedIndex:
    """Maps each feature to the indices of the rows that contain it."""

    def __init__(self, rows: pa.ChunkedArray, num_features: int):
        features, counts = from_list_array(rows)
        order = np.argsort(features, kind="stable")
        self._features = features[order]
        self._rows = owners(counts)[order]
        self._edges = lengths_to_offsets(np.bincount(features, minlength=num_features))

    def __getitem__(self, feature: int) -> np.ndarray:
        return self._rows[self._edges[feature] : self._edges[feature + 1]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, values[self._rows], len(self._edges) - 1
        ).astype(float)


def _newton_step(gradient: float, hessian: float) -> float:
    """Return the Newton step clipped to [-1, 1], since the loss has almost no curvature far from its minimum."""
    return -gradient / max(hessian, abs(gradient), 1e-12)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
