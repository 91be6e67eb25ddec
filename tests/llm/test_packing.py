"""Tests that sequence packing preserves every token, fills sequences and balances their cost."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from depthline.llm import queries
from depthline.llm.packing import AttentionCost, assign_to_sequences, pack_documents
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "twice <|endoftext|> over"),
    (3, "twice <|endoftext|> over"),
    (3, "another text under the same id"),
    (None, "no id"),
    (4, generate_text(1, 60_000)),
    *((10 + n, generate_text(n, n)) for n in range(40)),
]


def get_sequence_lengths(chunks) -> list[int]:
    """Return each sequence's length, asserting that its chunks are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id] and chunk.length > 0
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


def test_assigns_item_to_lowest_cost_sequence_rather_than_shortest():
    assignments = assign_to_sequences(np.array([6, 4, 3, 2]), 10, AttentionCost(0, 1))
    assert assignments.tolist() == [
        [0, 0, 6, 0, 0],
        [1, 0, 4, 1, 0],
        [2, 0, 3, 1, 4],
        [3, 0, 2, 1, 7],
    ]


def test_splits_item_that_fits_no_sequence():
    assignments = assign_to_sequences(np.array([7, 7, 6]), 10, AttentionCost())
    assert assignments.tolist() == [
        [0, 0, 7, 0, 0],
        [1, 0, 7, 1, 0],
        [2, 0, 3, 0, 7],
        [2, 3, 3, 1, 7],
    ]


def test_balances_cost_better_than_sequential_packing():
    lengths = np.random.default_rng(0).geometric(1 / 100, 3000).clip(max=1024)
    cost = AttentionCost(1, 0.01)
    _, _, chunk_lengths, sequence_ids, _ = assign_to_sequences(lengths, 1024, cost).T
    sequential_costs = np.bincount(np.cumsum(lengths) // 1024, cost(lengths))
    assert (
        np.bincount(sequence_ids, cost(chunk_lengths)).std()
        < 0.7 * sequential_costs.std()
    )


def test_edge_case_rows_round_trip(spark, encode):
    documents_df = with_clashing_columns(make_texts_df(spark, EDGE_CASE_ROWS))
    packed_df = pack_documents(
        documents_df, queries.tokenizer_path(), capacity=64, end_id=7
    )
    chunks = packed_df.collect()
    reassembled = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = reassembled[chunk.doc_id, chunk.doc_number, chunk.doc_tokens]
        assert chunk.start == len(ids)
        ids += np.frombuffer(chunk.ids, "<u4").tolist()
    assert Counter(
        (doc_id, n, *ids) for (doc_id, _, n), ids in reassembled.items()
    ) == Counter(
        (doc_id, len(encode(text)) + 1, *encode(text), 7)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert max(get_sequence_lengths(chunks)) == 64
    assert collect_row_counts(packed_df) == Counter(map(tuple, chunks))


def test_pools_in_same_task_use_distinct_sequence_ids(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    documents_df = make_texts_df(spark, EDGE_CASE_ROWS[7:])
    chunks = pack_documents(
        documents_df, queries.tokenizer_path(), 64, pool_tokens=100
    ).collect()
    assert max(get_sequence_lengths(chunks)) == 64


def test_recorded_documents(spark, recorded_dir, recorded_documents, encode):
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], "<u4")
        for row in recorded_documents
    }
    chunks = queries.packed_sequences(spark, recorded_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    lengths = get_sequence_lengths(chunks)
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_empty_table(spark):
    assert (
        pack_documents(make_texts_df(spark, []), queries.tokenizer_path()).collect()
        == []
    )
