"""Tests for hierarchical language identification (family, then language) on synthetic languages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from depthline.llm import queries
from depthline.llm.frames import sample_training_data
from depthline.llm.language import fit_language_model, identify_languages
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

SCHEMA = "text string, lang string"
LETTERS = {
    "da": "abdeghkæø",
    "sv": "abdeghkäö",
    "nl": "abdeghkij",
    "es": "acelmorsñ",
    "pt": "acelmorsã",
    "xx": "абвгде",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 30, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for n in range(40)
    ]
    rows += [(None, "da"), ("123", "zz"), ("words", None), rows[0]]
    return fit_language_model(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )


def test_classifiers_are_trained_only_between_and_within_families(model):
    assert model.families.classes == ["germanic", "romance", "xx"]
    assert [len(classifier.weights) for classifier in model.languages.values()] == [
        3,
        1,
        0,
    ]


def test_held_out_texts(model):
    for lang, alphabet in LETTERS.items():
        predictions = [
            model.predict(generate_text(n, 30, alphabet)) for n in range(100, 150)
        ]
        assert all(
            predicted == lang and 0.5 < score <= 1 for predicted, score in predictions
        )


def test_many_unrelated_languages_use_one_classifier_each(spark):
    alphabets = {
        f"x{n}": "".join(chr(0x4E00 + 3 * n + k) for k in range(5)) for n in range(60)
    }
    rows = [
        (generate_text(n, 20, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(3)
    ]
    large_model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    assert len(large_model.families.weights) == 60
    assert [
        large_model.predict(generate_text(9, 20, alphabet))[0]
        for alphabet in alphabets.values()
    ] == list(alphabets)


def test_distinguishes_regional_tags_within_family(spark):
    tags = {"pt-BR": "pt", "ES_mx": "es", "zh-Hans": "da", "zh-Hant": "sv"}
    rows = [
        (generate_text(n, 30, LETTERS[lang]), tag)
        for tag, lang in tags.items()
        for n in range(9)
    ]
    regional_model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    assert regional_model.families.classes == ["romance", "zh"]
    assert [
        regional_model.predict(generate_text(9, 30, LETTERS[lang]))[0]
        for lang in tags.values()
    ] == [*tags]


def test_rejects_model_too_large_to_broadcast(spark):
    dialects = spark.createDataFrame([("words", f"en-{n}") for n in range(40)], SCHEMA)
    with pytest.raises(ValueError, match="781 machines"):
        fit_language_model(dialects)


def test_edge_case_rows(spark, model):
    mostly_swedish = generate_text(0, 2000, LETTERS["es"]) + generate_text(
        0, 60_000, LETTERS["sv"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ !"),
        *[(None, "ГДЕ БАВ")] * 2,
        (4, mostly_swedish),
    ]
    predictions = identify_languages(
        with_clashing_columns(make_texts_df(spark, rows)), model
    )
    assert collect_row_counts(
        predictions.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == Counter(
        [
            *((n, "und", False) for n in (1, 2, 3)),
            *[(None, "xx", True)] * 2,
            (4, "sv", True),
        ]
    )


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    untrained_model = fit_language_model(empty_df)
    assert untrained_model.predict("any text") == ("und", 0)
    assert identify_languages(empty_df, untrained_model).collect() == []


def test_training_sample_is_bounded_and_preserves_rare_languages(spark):
    label = (
        F.when(F.col("id") < 20, "rare")
        .when(F.col("id") < 5000, "short")
        .otherwise("long")
    )
    text = F.lpad(
        F.col("id").cast("string"), F.when(label == "long", 1000).otherwise(10), "x"
    )
    examples = spark.range(10_000).select(text.alias("text"), label.alias("label"))
    counts = collect_row_counts(
        sample_training_data(examples, 1500, 600_000, F.col("label")).select("label")
    )
    assert counts == pytest.approx(
        {("rare",): 20, ("short",): 500, ("long",): 200}, rel=0.2
    )


def test_recorded_documents(spark, recorded_dir, recorded_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in recorded_documents}
    held_out = (
        queries.language_predictions(spark, recorded_dir).filter("held_out").collect()
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in held_out
        if row.lang_pred != "und"
    ]
    assert len(is_correct) > 150 and sum(is_correct) > 0.97 * len(is_correct)
