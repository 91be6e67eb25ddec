"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams: one-vs-rest for the
family, and one-vs-one voting within it. Each pairwise classifier is trained on only its two
languages, so it learns just the features that distinguish them.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import sigmoid, run_offsets
from depthline.llm.frames import (
    nest_row,
    prepare_for_udf,
    broadcast_model,
    sample_training_data,
    unnest_row,
    sanitize_text,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other language forms a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Limits the broadcast model to 128 MiB.
MAX_CLASSIFIERS = 512

_MAX_NGRAM_LENGTH = 3
_NUM_HASH_BUCKETS = 1 << 16
_SPARSE_ENTRY_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f2")])

# Scales a decision score to log-odds: a text on the margin boundary gets a probability of 0.95.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class OneVsRestClassifier:
    """A linear classifier with one weight row per class, separating it from all other classes."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the top class (first on ties) and the probability that it beats the runner-up."""
        scores = _decision_scores(self.weights, vector)
        best = int(scores.argmax())
        margin = float(scores[best] - np.delete(scores, best).max(initial=-np.inf))
        return self.classes[best], float(sigmoid(_SIGMOID_SLOPE * margin / 2))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear classifier with one weight row per class pair. Positive scores favour the first."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise win probability.

        Ties are broken by the larger minimum pairwise margin, then by class name.
        """
        scores = _decision_scores(self.weights, vector)
        margins = {name: [np.inf] for name in self.classes}
        for (first, second), score in zip(
            combinations(self.classes, 2), scores.tolist()
        ):
            margins[first].append(score)
            margins[second].append(-score)
        rank_keys = {
            name: (sum(x > 0 for x in values), min(values))
            for name, values in margins.items()
        }
        best = max(rank_keys, key=rank_keys.get)
        return best, float(sigmoid(_SIGMOID_SLOPE * rank_keys[best][1]))


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest family classifier, plus a one-vs-one language classifier for each family."""

    families: OneVsRestClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' probabilities."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        vector = _vectorize_text(text)
        family, family_probability = self.families.winner(vector)
        language, language_probability = self.languages[family].winner(vector)
        return language, family_probability * language_probability


@dataclass(frozen=True)
class LinearSvm:
    """Trainer for hinge-loss linear SVMs, using dual coordinate descent (Hsieh et al., 2008)."""

    cost: float = 2.0
    epochs: int = 10

    def one_versus_rest(
        self, vectors: Sequence[np.ndarray], labels: Sequence[str]
    ) -> OneVsRestClassifier:
        """Fit one binary classifier per label."""
        classes = sorted(set(labels))
        weights = [
            self._separate(
                [(x, 1 if y == positive_class else -1) for x, y in zip(vectors, labels)]
            )
            for positive_class in classes
        ]
        return OneVsRestClassifier(
            classes, np.array(weights, np.float32).reshape(-1, _NUM_HASH_BUCKETS)
        )

    def one_versus_one(
        self, vectors: Sequence[np.ndarray], labels: Sequence[str]
    ) -> OneVsOneClassifier:
        """Fit one binary classifier per pair of labels."""
        classes = sorted(set(labels))
        weights = [
            self._separate(
                [
                    (x, 1 if y == pair[0] else -1)
                    for x, y in zip(vectors, labels)
                    if y in pair
                ]
            )
            for pair in combinations(classes, 2)
        ]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, _NUM_HASH_BUCKETS)
        )

    def _separate(self, examples: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
        """Fit binary SVM weights on unit vectors labelled +1 or -1.

        Every third epoch is a full pass; the others visit only the current support vectors.
        """
        weights = np.zeros(_NUM_HASH_BUCKETS, np.float32)
        duals = np.zeros(len(examples))
        for epoch in range(self.epochs):
            active_set = np.flatnonzero((duals > 0) | (epoch % 3 == 0))
            for i in np.random.default_rng(epoch).permutation(active_set):
                vector, sign = examples[i]
                buckets = vector["slot"].astype(np.intp)
                values = vector["value"].astype(np.float32)
                margin_violation = 1 - sign * float(weights[buckets] @ values)
                dual = min(max(duals[i] + margin_violation, 0), self.cost)
                if dual != duals[i]:
                    weights[buckets] += float(dual - duals[i]) * sign * values
                    duals[i] = dual
        return weights


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    svm: LinearSvm = LinearSvm(),
) -> LanguageModel:
    """Fit a model on ``(text, lang)`` rows, skipping those with a null or without any letters.

    Training uses a hash-based sample of distinct rows, limited to about ``max_rows`` rows and
    ``max_bytes`` bytes of untruncated text, with an equal quota per language. A tag such as
    ``pt-BR`` is a separate language in the family of its primary subtag. Raises ``ValueError`` if
    the number of families plus language pairs within them exceeds ``MAX_CLASSIFIERS``.
    """

    @F.arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_vectorize_text(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    examples = documents.select(sanitize_text("text"), F.col("lang").alias("label"))
    examples = examples.dropna().filter(F.col("text").rlike(r"\p{L}"))
    sample = sample_training_data(examples, max_rows, max_bytes, stratum=F.col("label"))
    rows = sorted(
        sample.select("draw", "label", vectorize("text").alias("vector")).collect()
    )
    vectors = [np.frombuffer(row.vector, _SPARSE_ENTRY_DTYPE) for row in rows]

    family_by_tag = {
        tag: _get_language_family(tag, families) for tag in {row.label for row in rows}
    }
    family_sizes = Counter(family_by_tag.values())
    if (
        num_classifiers := sum(1 + math.comb(size, 2) for size in family_sizes.values())
    ) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need {num_classifiers} machines, more than {MAX_CLASSIFIERS}"
        )
    family_labels = [family_by_tag[row.label] for row in rows]
    language_classifiers = {}
    for family in sorted(family_sizes):
        indices = [i for i, label in enumerate(family_labels) if label == family]
        tags = [rows[i].label for i in indices]
        language_classifiers[family] = svm.one_versus_one(
            [vectors[i] for i in indices], tags
        )
    return LanguageModel(
        svm.one_versus_rest(vectors, family_labels), language_classifiers
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on each row's full ``text``.

    Text that is null, empty or has no letters gets ``und`` and score 0, as does all text if the
    model had no training data. Rows are scored independently, including duplicates. The output
    columns replace existing columns of the same names, and empty input produces an empty result.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model_broadcast.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    scored_df = nest_row(
        prepare_for_udf(documents), found=predict(sanitize_text("text"))
    )
    return unnest_row(scored_df.select("row", "found.*"), "lang_pred", "score")


def _get_language_family(tag: str, families: Mapping[str, Sequence[str]]) -> str:
    """Look up the family by full tag, then by primary subtag, defaulting to the subtag itself."""
    primary_subtag = re.split("[-_]", tag.lower())[0]
    matches = (
        name
        for key in (tag, primary_subtag)
        for name in families
        if key in families[name]
    )
    return next(matches, primary_subtag)


def _decision_scores(weights: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return weights.take(vector["slot"], axis=1) @ vector["value"].astype(np.float32)


def _vectorize_text(text: str) -> np.ndarray:
    """Return a sparse unit vector of the square roots of hashed n-gram relative frequencies."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    ngrams = [data + np.uint32(256)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length:])
    buckets = np.sort(np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> 16)
    offsets = run_offsets(buckets)
    vector = np.empty(len(offsets) - 1, _SPARSE_ENTRY_DTYPE)
    vector["slot"], vector["value"] = buckets[offsets[:-1]], np.sqrt(
        np.diff(offsets) / len(buckets)
    )
    return vector
