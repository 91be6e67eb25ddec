"""Tests for toxicity model sparsity and held-out accuracy. The toxic words are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depthline.llm import queries
from depthline.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> tuple[str, int]:
    """Generate a (text, label) pair.

    Toxic texts contain a trigger word, bigram or skip-gram. Some clean texts contain the same
    words in a different order.
    """
    filler = generate_text(-seed, 1)
    phrases = [
        "zork",
        "go away",
        f"you {filler} fool",
        "away go",
        f"fool {filler} you",
        *[""] * 5,
    ]
    return (
        f"{generate_text(seed, 30)} {phrases[seed % 10]} {generate_text(seed + 10_000, 30)}",
        int(seed % 10 < 3),
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = make_texts_df(
        spark, [(n, example(n)[0]) for n in range(600)] + [(600, None)]
    )
    labels = [(n, example(n)[1]) for n in range(601)] + [(None, 1), (5, None), (0, 1)]
    training_dfs = documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_toxicity_model(*map(with_clashing_columns, training_dfs))


def test_model_is_sparse_and_classifies_held_out_texts(model):
    texts, labels = zip(*map(example, range(1000, 1500)))
    assert list(model.scores(pa.array(texts)) >= 0.7) == list(labels)
    assert len(model.features) < 10


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = generate_text(0, 60_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "go"),
        (4, "away"),
        (None, "same"),
        (None, "same"),
        (5, long_text),
    ]
    toxic_rows = [(6, "«ZORK»!"), (7, f"{long_text} zork")]
    documents_df = with_clashing_columns(make_texts_df(spark, clean_rows + toxic_rows))
    scores = dict(
        score_toxicity(documents_df, model).select("doc_id", "score").collect()
    )
    assert 0 < scores[1] == scores[2] < 0.1
    filtered_df = drop_toxic(documents_df, model, 0.7)
    assert collect_row_counts(filtered_df) == collect_row_counts(
        with_clashing_columns(make_texts_df(spark, clean_rows))
    )


def test_empty_tables(spark):
    empty_df = make_texts_df(spark, [])
    untrained_model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert list(untrained_model.scores(pa.array(["any text", None]))) == [0.5, 0.5]
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_recorded_documents_are_scored_accurately_without_label_leakage(
    spark, recorded_dir, tmp_path
):
    labels = pq.read_table(f"{recorded_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1]
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, recorded_dir).collect()
    }
    assert all(
        predictions[row["doc_id"]].held_out == (row in held_out) for row in labels
    )
    is_correct = [
        predictions[row["doc_id"]].predicted == row["toxic"] for row in held_out
    ]
    assert sum(is_correct) > 0.92 * len(is_correct)

    for row in held_out:
        row["toxic"] ^= 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{recorded_dir}/documents.parquet")
    assert set(queries.toxicity_scores(spark, str(tmp_path)).collect()) == set(
        predictions.values()
    )
