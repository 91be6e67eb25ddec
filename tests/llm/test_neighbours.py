"""Tests for multi-index hashing: exact Hamming radius search and nearest-neighbour recall."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthline.llm import queries
from depthline.llm.neighbours import (
    MultiIndex,
    MultiIndexHashing,
    Quantiser,
    find_nearest_neighbours,
)
from depthline.llm.vectors import directions
from tests.llm.building import run_corpus_sql, make_vectors_df, with_clashing_columns


@pytest.mark.parametrize(("bits", "substring_bits"), [(64, 13), (10, 3), (3, 13)])
def test_probing_finds_every_code_at_its_hamming_distance(bits, substring_bits):
    codes = np.random.default_rng(bits).random((500, bits)) < 0.5
    shells = MultiIndex(codes, substring_bits).shells(~codes[0])
    distances = (codes == codes[0]).sum(axis=1)
    expected = [list(np.flatnonzero(distances == radius)) for radius in range(bits + 1)]
    assert [list(rows) for rows in shells] == expected


def test_training_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(8, 16)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(400, 16)
    )
    trained, untrained = (
        np.abs(Quantiser.fit(sample, n).rotated(sample)).mean() for n in (30, 0)
    )
    assert trained > 1.05 * untrained


def test_recall_over_several_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 48)) + 0.5
    cosines = directions(vectors) @ directions(vectors).T - 9 * np.eye(3000)
    index = MultiIndexHashing(shard_rows=1200, block_queries=200, max_sample=500)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    actual = find_nearest_neighbours(
        vectors_df, F.col("vec_id") % 10 == 0, 5, index
    ).collect()
    expected = {(q, n) for q in range(0, 3000, 10) for n in np.argsort(-cosines[q])[:5]}
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )
    assert all(
        math.isclose(row.score, cosines[row.query_id, row.vec_id]) for row in actual
    )


def test_handles_invalid_vectors_duplicates_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (5, [6.0, 8.0]),
    ]
    rows += [(9, [-1e300, 0.0]), *((0, vector) for vector in invalid_vectors)]
    embeddings_df = with_clashing_columns(make_vectors_df(spark, rows))
    actual = (
        find_nearest_neighbours(embeddings_df, F.col("vec_id") == 0, k=9)
        .orderBy("rank")
        .collect()
    )
    expected = [
        (0, 1, 0, 1.0),
        (0, 2, 5, 0.6),
        (0, 3, 7, 0.6),
        (0, 4, None, 0.6),
        (0, 5, 9, -1.0),
    ]
    assert actual[::2] == actual[1::2] == expected


def test_recall_on_recorded_embeddings(spark, recorded_dir):
    exact_rows = run_corpus_sql(queries.EXACT_NEIGHBOURS_SQL, recorded_dir).to_pylist()
    expected = {
        (row["query_id"], row["vec_id"], round(row["score"], 12)) for row in exact_rows
    }
    actual = queries.nearest_embeddings(spark, recorded_dir).collect()
    hits = expected & {
        (row.query_id, row.vec_id, round(row.score, 12)) for row in actual
    }
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(make_vectors_df(spark, []), F.lit(True)).collect() == []
    )
