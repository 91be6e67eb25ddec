"""Tests for rule-based URL filtering with a boosted-tree fallback. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from depthline.llm import queries
from depthline.llm.boosting import BoostingTrainer, predict_probability
from depthline.llm.url_filter import fit_url_model, classify_urls, label_by_host_words
from tests.comparing import assert_same_rows
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)

LABELLED_SCHEMA = "url string, label int"
LONG_PATH = "/" + "ab/" * 30_000

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    (
        "HTTP://WWW.Example.ORG/es/x?a=1",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org/en/12#/x",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://É.com/de/\n😀", "É.com", "/de/\n😀", "com/de/", "block"),
    ("http://É.com/de/\n😀", "É.com", "/de/\n😀", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://a.net?to=http://a.com/de/", "a.net", "", None, "allow"),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, "org/", "allow"),
]


def made_up_url(seed: int) -> tuple[str, int]:
    """Generate a (url, label) pair that is either benign or has one of three suspicious features."""
    rng = random.Random(seed)
    name, page = generate_text(seed, 2).split()
    variant = rng.randrange(6)
    host = f"{name}{rng.randrange(10**5, 10**8)}" if variant == 0 else name
    tld = "zip" if variant == 1 else rng.choice(["com", "org", "net"])
    query = "&".join(
        ["a=1"] * (rng.randint(4, 7) if variant == 2 else rng.randint(0, 2))
    )
    return f"https://{host}.{tld}/{page}?{query}", int(variant < 3)


def test_applies_rules_to_edge_case_urls(spark):
    untrained_model = fit_url_model(
        spark.createDataFrame([(None, 1), ("http://a", None)], LABELLED_SCHEMA)
    )
    pages_df = spark.createDataFrame([case[:1] for case in CASES], "url string")
    classified_df = classify_urls(
        with_clashing_columns(pages_df), queries.URL_RULES, untrained_model
    )
    assert collect_row_counts(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(CASES)
    assert collect_row_counts(classified_df.select("score", "row")) == {
        (0.5, "extra"): len(CASES)
    }
    assert classify_urls(pages_df.limit(0), [], untrained_model).collect() == []


def test_classifies_held_out_urls_by_lexical_features(spark):
    model = fit_url_model(
        spark.createDataFrame(map(made_up_url, range(3000)), LABELLED_SCHEMA), 1000
    )
    held_out_df = spark.createDataFrame(
        map(made_up_url, range(3000, 3500)), LABELLED_SCHEMA
    )
    counts = collect_row_counts(
        classify_urls(held_out_df, [], model).select("label", "verdict")
    )
    assert counts[1, "block"] + counts[0, "allow"] >= 495


def test_trees_learn_feature_interactions(spark):
    points = np.random.default_rng(0).random((600, 2)).round(1)
    labels = ((points[:, 0] > 0.35) != (points[:, 1] > 0.65)).astype(float)
    trees = BoostingTrainer().fit(points, ["x", "y"], labels)
    scores_df = spark.createDataFrame(points.tolist(), "x double, y double").select(
        predict_probability(trees)
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(labels, abs=0.1)


def test_host_labelling_matches_whole_words_only(spark):
    urls = ["http://best-casino.test/", "http://roads.test/casino", None]
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert collect_row_counts(label_by_host_words(pages_df)) == Counter(
        zip(urls, [1, 0, 0])
    )


def test_recorded_pages(spark, recorded_dir):
    classified_df = queries.url_verdicts(spark, recorded_dir)
    expected = run_corpus_sql(queries.FITTING_URL_RULES_SQL, recorded_dir)
    assert_same_rows(classified_df.select(*expected.column_names), expected)
    assert set(
        collect_row_counts(classified_df.filter("rule is null").select("verdict"))
    ) == {("allow",), ("block",)}
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
