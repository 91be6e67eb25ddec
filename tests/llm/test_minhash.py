"""Tests that MinHash near-duplicate components match a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm import queries
from depthline.llm.frames import MAX_BROADCAST_BYTES
from depthline.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from depthline.llm.words import shingle_sets
from tests.llm import brute_force
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, " oNE\n"),
    (6, "É"),
    (7, "é"),
    (8, "a b c d e"),
    (9, "a b c d e f"),
    (10, "p q r s"),
    (11, "p q r s t"),
    (12, "a repeated row"),
    (12, "a repeated row"),
    (12, "another text under the same id"),
    (None, "a repeated row"),
    (None, "no id"),
    (13, LONG_TEXT),
    (14, LONG_TEXT + " and more"),
    (15, LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(1, 30_000)),
]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(2)}"
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abB \n\x00\xa0é", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(hashes)
        for hashes in shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    reference_sets = [brute_force.get_shingles(text, shingle_size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_signature_values_collide_independently_at_jaccard_rate():
    word_lists = [generate_text(seed, 51).split() for seed in range(2000)]
    texts = [" ".join(words[:count]) for words in word_lists for count in (51, 41)]
    signature_batches = MinHash(words=2).sign(
        [pa.record_batch({"key": texts, "text": texts})]
    )
    signatures = np.array(
        pa.concat_batches(list(signature_batches))["signature"].to_pylist()
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (64 * 0.8, 3.2), abs=0.25
    )
    assert collisions.min() >= MinHash().match_threshold > 32


def test_edge_case_rows(spark):
    documents = with_clashing_columns(make_texts_df(spark, EDGE_CASE_ROWS))
    actual = collect_row_counts(find_near_duplicates(documents, MinHash(words=2)))
    assert actual == brute_force.near_duplicates(EDGE_CASE_ROWS, 2)
    assert {row[0] for row in actual if not row[3]} == {5, 9, 14, None}


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    documents = with_clashing_columns(make_texts_df(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(documents, MinHash(words=2))
    expected_dropped = {EDGE_CASE_ROWS[n] for n in (4, 8, 14, 17)}
    assert deduplicated.columns == documents.columns
    assert collect_row_counts(deduplicated) == Counter(
        {
            row
            for row in collect_row_counts(documents)
            if row[:2] not in expected_dropped
        }
    )


def test_near_threshold_clusters_across_blocks_match_brute_force(spark, configure):
    configure(MAX_BROADCAST_BYTES, -1)
    rows = [
        (n, apply_random_edits(generate_text(n % 2, 40), n, 2 + n % 5))
        for n in range(300)
    ]
    actual = collect_row_counts(
        find_near_duplicates(make_texts_df(spark, rows), MinHash(words=2, block_size=8))
    )
    assert actual == brute_force.near_duplicates(rows, 2)
    assert 20 < sum(is_kept for *_, is_kept in actual) < 280


def test_recorded_documents(spark, recorded_dir, recorded_documents):
    rows = [(row["doc_id"], row["text"]) for row in recorded_documents]
    actual = queries.near_duplicate_components(spark, recorded_dir)
    assert collect_row_counts(actual) == brute_force.near_duplicates(rows, 2)


def test_empty_table(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []
