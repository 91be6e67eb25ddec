"""Tests that embedding deduplication matches brute force and its estimates meet their error bounds."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from depthline.llm import queries
from depthline.llm.embedding_dedup import BinaryCodes, find_embedding_duplicates
from depthline.llm.frames import MAX_BROADCAST_BYTES
from depthline.llm.vectors import directions
from tests.llm.brute_force import get_component_ids
from tests.llm.building import (
    collect_row_counts,
    make_vectors_df,
    with_clashing_columns,
)


def generate_pairs_with_cosine(
    cosine: float, num_pairs: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    first, other = map(
        directions, np.random.default_rng(seed).normal(size=(2, num_pairs, 32))
    )
    orthogonal = directions(other - first * (first * other).sum(axis=1, keepdims=True))
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(ids: list[int], vectors: np.ndarray) -> Counter:
    adjacency = directions(vectors) @ directions(vectors).T >= 0.9
    component_ids = get_component_ids(ids, lambda a, b: adjacency[a, b])
    return Counter(
        (i, n - 1, root, i == root)
        for i, n, root in zip(ids, adjacency.sum(1), component_ids)
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    codes = BinaryCodes()
    rotated = (
        vectors @ codes.rotation(32)
        for vectors in generate_pairs_with_cosine(0.9, 2000)
    )
    encoded = (pa.record_batch(codes.encode(vectors)) for vectors in rotated)
    estimates, errors = map(np.diagonal, codes.estimate(*encoded))
    assert abs(estimates.mean() - 0.9) < 0.003
    assert 0.5 < ((estimates - 0.9) / errors).std() < 1


def test_spherical_caps_match_configured_miss_rate():
    cap_centers = np.random.default_rng(1).normal(size=(32, 500))
    cap_height = BinaryCodes(miss_rate=0.05).cap_height(500)
    first, second = (
        vectors @ cap_centers >= cap_height
        for vectors in generate_pairs_with_cosine(0.9, 5000)
    )
    assert 0.03 < 1 - (first & second).any(axis=1).mean() < 0.07


def test_more_caps_preserve_recall_and_reduce_false_positives():
    def compute_collisions(num_caps: int) -> np.ndarray:
        codes = BinaryCodes()
        assignments = (
            codes.caps_of(vectors, num_caps, codes.cap_height(num_caps))
            for vectors in generate_pairs_with_cosine(0.9, 300)
        )
        first, second = (
            [set(cap_ids) for cap_ids in assignment.to_pylist()]
            for assignment in assignments
        )
        return np.array([[bool(a & b) for b in second] for a in first])

    coarse_collisions = compute_collisions(1 << 16)
    fine_collisions = compute_collisions(1 << 20)
    assert coarse_collisions.diagonal().all() and fine_collisions.diagonal().all()
    assert fine_collisions.sum() < coarse_collisions.sum() / 2


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1e300, -0.0]), (3, [5.0, 2.0])]
    rows += [(2, [1.0, 1.0]), (4, [-1.0, 0.0]), *enumerate(2 * invalid_vectors, 10)]
    actual = find_embedding_duplicates(
        with_clashing_columns(make_vectors_df(spark, rows))
    )
    expected_component = 2 * [(1, 3, 1, True)] + [
        (None, 3, 1, False),
        (3, 4, 1, False),
        (2, 1, 1, False),
    ]
    assert collect_row_counts(actual) == Counter(
        expected_component + [(n, 0, n, True) for n in (4, *range(10, 24))]
    )


def test_dense_and_sparse_clusters_across_blocks_match_brute_force(spark, configure):
    configure(MAX_BROADCAST_BYTES, -1)
    rng = np.random.default_rng(2)
    noise_scales = rng.uniform(0, 0.5, (400, 1))
    centroids = rng.normal(size=(2, 32)).repeat(200, axis=0)
    clustered = centroids + noise_scales * rng.normal(size=(400, 32))
    near_threshold = [
        *generate_pairs_with_cosine(0.900001, 50, 3),
        *generate_pairs_with_cosine(0.899999, 50, 4),
    ]
    vectors = np.concatenate([clustered, clustered[:30], *near_threshold])
    embeddings = make_vectors_df(spark, enumerate(vectors.tolist()))
    actual = find_embedding_duplicates(embeddings, BinaryCodes(block_size=32))
    assert collect_row_counts(actual) == brute_force_deduplicate(
        list(range(len(vectors))), vectors
    )


def test_recorded_embeddings(spark, recorded_dir):
    table = pq.read_table(f"{recorded_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_deduplicate(table["vec_id"], np.array(table["embedding"]))
    assert (
        collect_row_counts(queries.embedding_components(spark, recorded_dir))
        == expected
    )


def test_empty_table(spark):
    assert find_embedding_duplicates(make_vectors_df(spark, [])).collect() == []
