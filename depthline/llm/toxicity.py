"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The optimiser is FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Features are scaled by their log-count ratio, as proposed by Wang and Manning, "Baselines
and Bigrams" (2012), so that a few abusive words stand out among thousands of harmless ones.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import chain, sigmoid, lengths_to_offsets, sorted_unique
from depthline.llm.batches import list_array, chunk_slices
from depthline.llm.frames import (
    nest_row,
    prepare_for_udf,
    broadcast_model,
    sample_training_data,
    unnest_row,
    sanitize_text,
)
from depthline.llm.words import word_hashes

# Word offsets relative to the first word of a phrase: a bigram and a 1-skip bigram.
PHRASE_OFFSETS = ((1,), (2,))

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"
_PREFILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression: sorted feature hashes, non-zero weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices = _lookup_feature_indices(self.features, _extract_feature_sets(texts))
        return sigmoid(
            self.intercept + np.array([self.weights[idx].sum() for idx in indices])
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal. ``alpha`` and ``beta`` set per-coordinate learning rates, ``l1`` sparsity."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 10

    def fit(
        self, examples: Sequence[np.ndarray], values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as feature indices, with one fixed value per feature."""
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))

        def compute_weights(idx: np.ndarray | slice) -> np.ndarray:
            thresholded = np.sign(z[idx]) * np.maximum(np.abs(z[idx]) - self.l1, 0)
            return -thresholded / (
                (self.beta + np.sqrt(grad_sq_sum[idx])) / self.alpha + self.l2
            )

        for epoch in range(self.epochs):
            for row in np.random.default_rng(epoch).permutation(len(examples)):
                idx = examples[row]
                weights = compute_weights(idx)
                gradient = (sigmoid(weights @ values[idx]) - labels[row]) * values[idx]
                new_grad_sq_sum = grad_sq_sum[idx] + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[idx])
                ) / self.alpha
                z[idx] += gradient - sigma * weights
                grad_sq_sum[idx] = new_grad_sq_sum
        return compute_weights(slice(None))


@dataclass(frozen=True)
class LogCountRatio:
    """Scale each feature by the amount its log-count ratio exceeds ``floor``.

    Counts are smoothed with ``smoothing`` pseudo-documents. Phrases far outnumber words and produce
    more spurious correlations with toxicity, so they are down-weighted by ``phrase_share``.
    """

    smoothing: float = 2.0
    floor: float = 1.5
    phrase_share: float = 0.5

    def values(
        self,
        features: np.ndarray,
        n_toxic: np.ndarray,
        n_clean: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Compute feature values from toxic and clean document frequencies and the toxic prior."""
        odds = (n_toxic + self.smoothing * prior) / (
            n_clean + self.smoothing * (1 - prior)
        )
        excess = np.maximum(
            np.log(odds) - math.log(prior / (1 - prior)) - self.floor, 0
        )
        return excess * np.where(features & 1, self.phrase_share, 1)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    optimiser: Ftrl = Ftrl(),
    scaler: LogCountRatio = LogCountRatio(),
) -> ToxicityModel:
    """Fit a model on the ``(doc_id, text)`` rows that have ``(doc_id, toxic)`` labels of 0 or 1.

    Training uses at most ``max_rows`` distinct examples, selected by hash and downsampled to about
    ``max_bytes`` bytes without truncating texts. Rows with a null id, text or label are skipped.
    With no examples, the model scores every text 0.5.
    """

    @F.arrow_udf("array<int>")
    def featurise(texts: pa.Array) -> pa.Array:
        feature_sets = list(_extract_feature_sets(texts))
        return list_array(
            np.concatenate(feature_sets),
            lengths_to_offsets([len(features) for features in feature_sets]),
        )

    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    train_labels = valid_labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).distinct()
    train_labels = train_labels.orderBy(F.xxhash64("doc_id", "label")).limit(max_rows)
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(train_labels), "doc_id")
    )
    sample = sample_training_data(examples, max_rows, max_bytes, stratum=F.lit("all"))
    table = (
        sample.withColumn("features", featurise(sanitize_text("text")))
        .drop("text")
        .toArrow()
    )
    order = np.argsort(table["draw"].to_numpy())
    feature_sets = [table["features"][row].values.to_numpy() for row in order]
    return _fit_model(feature_sets, table["label"].to_numpy()[order], optimiser, scaler)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed only from the row's full ``text``.

    Null and empty texts get the same score as texts with no weighted features. Rows are scored
    independently, including duplicates. An existing ``score`` column is overwritten. Empty input
    returns an empty result.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.scores(texts))

    return prepare_for_udf(documents).withColumn("score", score(sanitize_text("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    scored = score_toxicity(nest_row(documents, text=F.col("text")), model)
    return unnest_row(scored.filter(F.col("score") < threshold))


def _extract_feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 32-bit feature hashes: even for words, odd for phrases."""
    for chunk in chunk_slices(texts):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts[chunk]), _OTHER_SEPARATORS, " "
        )
        words, offsets = word_hashes(normalised, _ASCII_SEPARATORS)
        ngrams = [(words.astype(np.int32) & ~1, 0)]
        for pattern_id, word_offsets in enumerate(PHRASE_OFFSETS):
            phrases = words + np.uint64(pattern_id)
            for word_offset in word_offsets:
                phrases = chain(phrases, np.roll(words, -word_offset))
            ngrams.append((phrases.astype(np.int32) | 1, word_offsets[-1]))
        for start, end in pairwise(offsets.tolist()):
            features = [
                hashes[start : max(start, end - lookahead)]
                for hashes, lookahead in ngrams
            ]
            yield sorted_unique(np.concatenate(features))


def _lookup_feature_indices(
    vocabulary: np.ndarray, feature_sets: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each feature set's indices in the sorted ``vocabulary``, skipping unknown features."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[vocabulary & _PREFILTER_MASK] = True
    for features in feature_sets:
        features = features[prefilter[features & _PREFILTER_MASK]]
        indices = np.searchsorted(vocabulary, features, "right") - 1
        yield indices[vocabulary[indices] == features]


def _fit_model(
    feature_sets: list[np.ndarray],
    labels: np.ndarray,
    optimiser: Ftrl,
    scaler: LogCountRatio,
) -> ToxicityModel:
    toxic_features = np.concatenate(
        [np.empty(0, np.int32), *(feature_sets[i] for i in np.flatnonzero(labels))]
    )
    features, n_toxic = np.unique(toxic_features, return_counts=True)
    features, n_toxic = features[n_toxic > 1], n_toxic[n_toxic > 1]
    doc_freq = np.zeros(len(features))
    for indices in _lookup_feature_indices(features, feature_sets):
        doc_freq[indices] += 1
    prior = (len(toxic_features) + 1) / (sum(map(len, feature_sets)) + 2)
    values = scaler.values(features, n_toxic, doc_freq - n_toxic, prior)
    features, values = features[values > 0], np.append(values[values > 0], 1.0)

    examples = list(_lookup_feature_indices(features, feature_sets))
    augmented = list(_augment_toxic_examples(compress(examples, labels), values))
    with_intercept = [
        np.append(indices, len(features)) for indices in examples + augmented
    ]
    weights = values * optimiser.fit(
        with_intercept, values, np.append(labels, [1] * len(augmented))
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def _augment_toxic_examples(
    examples: Iterable[np.ndarray], values: np.ndarray
) -> Iterator[np.ndarray]:
    """Randomly split each toxic example in two and yield the halves that retain a strong feature.

    Abusive words tend to co-occur. Without augmentation, each would learn only a fraction of the
    weight needed to flag a text on its own.
    """
    rng = np.random.default_rng(0)
    for indices in examples:
        mask = rng.random(len(indices)) < 0.5
        for half in (indices[mask], indices[~mask]):
            if len(half) and 2 * values[half].max() >= values[indices].max():
                yield half
