"""Tests for repeated-span detection against a brute-force substring count."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm import queries
from depthline.llm.frames import MAX_BROADCAST_BYTES
from depthline.llm.repeats import (
    SuffixSearch,
    build_keyed_segments,
    mark_repeats,
    remove_repeats,
)
from depthline.llm.suffix_sort import HASH_BASE, HashedText, sort_suffixes
from tests.llm import brute_force
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

FRAGMENTS = [b"a" * 9, b"ab", b"ba", b"\xff"]
PASSAGE = generate_text(1, 100)[:200]
OTHER = generate_text(2, 200)
EDGE_CASE_TEXTS = [
    None,
    "",
    "short and twice",
    "short and twice",
    f"<{PASSAGE}>",
    f"[{PASSAGE}]",
    f"({PASSAGE[:199]})",
    OTHER[:150],
    OTHER[150:300],
    OTHER,
    "a" * 200,
    "b" * 201,
    "start" + "xyz" * 40_000 + "end",
    generate_text(3, 60) + "!" + generate_text(4, 60) + "?" + generate_text(3, 60),
    generate_text(5, 80),
    generate_text(5, 80),
    generate_text(6, 30_000)
    + PASSAGE
    + generate_text(7, 9000)
    + generate_text(6, 7000),
]


def assert_matches_brute_force(spark, texts, search):
    documents_df = with_clashing_columns(
        make_texts_df(spark, [(None, text) for text in texts])
    )
    marked_rows = mark_repeats(documents_df, search).collect()
    expected = brute_force.repeats(texts, search.length)
    actual = Counter(
        (row.text, (tuple(map(tuple, row.spans)), bytes(row.kept)))
        for row in marked_rows
    )
    assert actual == Counter(zip(texts, expected))


# With base 1 the hash is the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=30), st.integers(1, 30))
def test_sorts_suffixes_regardless_of_hash_collisions(base, fragments, depth):
    data = b"".join(fragments)
    offsets = np.arange(len(data) - depth + 1)
    text = HashedText(np.frombuffer(data, np.uint8), depth, base)
    order, equals_next = sort_suffixes(text, offsets, offsets % 2)
    keys = [(offset % 2, data[offset : offset + depth]) for offset in order]
    assert sorted(order) == list(offsets) and keys == sorted(keys)
    assert list(equals_next) == [a == b for a, b in zip(keys, [*keys[1:], None])]


def test_sort_needs_one_verification_pass_without_collisions(monkeypatch):
    data = (
        np.random.default_rng(0).choice([97, 98], 3000, p=[0.95, 0.05]).astype(np.uint8)
    )
    text, calls = HashedText(data, 50), []
    compare_bytes = text.difference
    monkeypatch.setattr(
        text, "difference", lambda a, b: calls.append(a) or compare_bytes(a, b)
    )
    sort_suffixes(text, np.arange(2951), np.zeros(2951, np.int64))
    assert len(calls) == 1


def test_edge_case_texts_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS, SuffixSearch())


def test_skewed_buckets_are_split_without_missing_repeats(spark, configure):
    configure(MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts = [
        generate_text(n, 4, "ab") + "a shared line" + generate_text(-n - 1, 4, "ab")
        for n in range(150)
    ]
    assert_matches_brute_force(spark, texts, SuffixSearch(length=21, part_pieces=4))


def test_removal_respects_utf8_boundaries_and_preserves_unaffected_rows(spark):
    # Both accented letters have the same UTF-8 lead byte, so it is part of the repeated span.
    rows = [
        (1, f"a{PASSAGE}éb"),
        (2, f"c{PASSAGE}èd"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (6, "ü"),
    ]
    documents_df = with_clashing_columns(make_texts_df(spark, rows))
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert {(row.doc_id, row.text, row.spans) for row in deduplicated_df.collect()} == {
        (doc_id, text, "extra") for doc_id, text in [(1, "ab"), (2, "cd"), *rows[3:]]
    }


def test_recorded_documents(spark, recorded_dir, recorded_documents):
    texts = [row["text"] for row in recorded_documents]
    expected = Counter()
    for row, (spans, retained_bytes) in zip(
        recorded_documents, brute_force.repeats(texts, 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected[
            row["doc_id"], size, size - len(retained_bytes), len(spans), digest
        ] += 1
    assert (
        collect_row_counts(queries.repeated_passages(spark, recorded_dir)) == expected
    )


def test_empty_table(spark):
    assert remove_repeats(make_texts_df(spark, [])).collect() == []


def test_segment_shuffle_keys_are_independent_of_input_order(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {generate_text(0, 60)}".encode())
        for n in range(1, 9)
    ]

    def collect_segments(texts: list[tuple]):
        hashed_df = spark.createDataFrame(
            texts, "text_hash long, bytes binary"
        ).coalesce(1)
        return collect_row_counts(build_keyed_segments(hashed_df, SuffixSearch()))

    assert collect_segments(rows) == collect_segments(rows[::-1])
