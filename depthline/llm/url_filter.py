"""URL filtering with allow/block rules, falling back to a classifier on lexical features."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.boosting import BoostingTrainer, Split, predict_probability
from depthline.llm.frames import nest_row, unnest_row
from depthline.plans.shaping import with_columns_no_inline

# Hostname keywords that indicate advertising, adult, gambling, drug or spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SUFFIXES = ("host_suffix", "path_suffix")
_MAX_SUFFIXES = 100
_SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a lowercase host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the source column and lookup table for each suffix feature."""

    trees: Sequence[Split | float]
    suffix_statistics: Mapping[str, tuple[str, Mapping[str, float]]]


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return weakly labelled ``(url, label)`` rows for use when no reviewed URLs are available.

    The label is 1 if any token in the host is one of ``words``.
    """
    host_words = F.split(_parse_url(F.col("url"))["host"], "[^a-z]+")
    label = F.arrays_overlap(host_words, F.lit(list(words))).cast("int")
    return pages.select("url", label.alias("label"))


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> UrlModel:
    """Train a URL classifier on ``(url, label)`` rows, where label 1 marks a URL to block.

    Drops rows with nulls, deduplicates, and samples the ``max_rows`` rows with the smallest
    hashes. With no training rows, the model scores every URL 0.5.
    """
    sample = (
        labelled.select("url", F.col("label").cast("int"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url", "label"))
        .limit(max_rows)
    )
    features = _lexical_features()
    features_df = sample.withColumns(_parse_url(F.col("url"))).withColumns(
        features | _extract_suffixes()
    )
    rows = features_df.select("label", *features, *_SUFFIXES).collect()
    labels = np.array([row["label"] for row in rows], float)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(features, 1)
    }
    statistics = {}
    for suffix in _SUFFIXES:
        values = [row[suffix] for row in rows]
        for stat_name, lookup in _suffix_statistics(values, labels).items():
            statistics[f"{suffix}_{stat_name}"] = suffix, lookup
            columns[f"{suffix}_{stat_name}"] = [
                lookup.get(value, 0.0) for value in values
            ]
    matrix = np.array(list(columns.values()), float).T
    return UrlModel(boosting.fit(matrix, list(columns), labels), statistics)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns based on ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the URL is blocked when its model score exceeds ``threshold``. Runs as a single projection with
    no shuffle.

    A URL that is null, empty or missing ``://`` gets an empty host and path and falls back to the
    model. URLs are not truncated, and duplicate rows are classified independently. Existing
    columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    parsed_df = with_columns_no_inline(
        nest_row(pages, url=F.col("url")), **_parse_url(F.col("url"))
    )
    features_df = with_columns_no_inline(
        parsed_df,
        **_lexical_features(),
        **_extract_suffixes(),
        fit=_longest_matching_rule(rules),
    )
    statistics = {
        name: _lookup_or_zero(F.col(suffix), lookup)
        for name, (suffix, lookup) in model.suffix_statistics.items()
    }
    scored_df = with_columns_no_inline(features_df, **statistics).withColumn(
        "score", predict_probability(model.trees)
    )
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    classified_df = scored_df.withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", model_verdict)}
    )
    return unnest_row(classified_df, "host", "path", "rule", "score", "verdict")


def _parse_url(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return {"url": url, "host": host, "path": path, "query": query}


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _lexical_features() -> dict[str, Column]:
    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / F.greatest(F.length(column), F.lit(1))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count_matches("query", "[^&]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _extract_suffixes() -> dict[str, Column]:
    """Extract the top-level domain and the file extension."""
    return {
        "host_suffix": F.regexp_extract("host", r"\.([^.:]{1,63})\.?(:[0-9]*)?$", 1),
        "path_suffix": F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1),
    }


def _suffix_statistics(
    suffixes: Sequence[str], labels: np.ndarray
) -> dict[str, dict[str, float]]:
    """Compute frequency and target encodings for the most common suffixes.

    ``frequency`` is the log-scaled count. ``risk`` is the smoothed block rate minus the base rate.
    """
    top_suffixes = Counter(suffixes).most_common(_MAX_SUFFIXES)
    blocked_counts = Counter(suffix for suffix, label in zip(suffixes, labels) if label)
    base_rate = float(labels.sum()) / max(len(labels), 1)
    return {
        "frequency": {suffix: math.log1p(count) for suffix, count in top_suffixes},
        "risk": {
            suffix: (blocked_counts[suffix] - base_rate * count)
            / (count + _SUFFIX_SMOOTHING)
            for suffix, count in top_suffixes
        },
    }


def _lookup_or_zero(key: Column, lookup: Mapping[str, float]) -> Column:
    entries = F.map_from_arrays(F.lit(list(lookup)), F.lit(list(lookup.values())))
    return F.coalesce(
        F.try_element_at(entries.cast("map<string, double>"), key), F.lit(0.0)
    )
