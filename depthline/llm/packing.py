"""Pack documents into training sequences, balancing token count and compute cost."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from depthline.llm.arrays import lengths_to_offsets, run_indices, concat_ranges
from depthline.llm.batches import binary_array, rebatch_by_size, list_array
from depthline.llm.frames import number_documents
from depthline.llm.pretokens import ByteBpe, broadcast_tokenizer

PACKED_SCHEMA = (
    "doc_id long, doc_number long, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Transformer compute cost of a segment whose tokens attend only to one another.

    A layer of width ``d`` takes about ``24 * d**2`` operations per token and ``4 * d`` per pair of
    tokens. The defaults use that ratio for a width of 768.
    """

    per_token: float = 1.0
    per_pair: float = 1 / (6 * 768)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return length * (self.per_token + self.per_pair * length)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    cost_model: AttentionCost = AttentionCost(),
    pool_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per document segment: its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and
    its token ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.

    Each task buffers pools of about ``pool_tokens`` tokens and packs them with
    :func:`assign_to_sequences`, so there is no shuffle and each pool needs less than one sequence
    of padding. The layout depends on the input partitioning and is stable across task retries.

    ``end_id`` is appended to every document, so a null or empty text produces only that token. Long
    documents span as many sequences as needed. Every row is packed, including duplicates and rows
    with null or non-unique ids; ``doc_number`` distinguishes them. Documents of equal length are
    packed in id order. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 33
        for pool in _iter_pools(
            _tokenize_batches(batches, ByteBpe(tokenizer.value), end_id), pool_tokens
        ):
            segments = _pack_pool(pool, capacity, cost_model, next_sequence_id)
            next_sequence_id = pc.max(segments["sequence_id"]).as_py() + 1
            yield segments
            pa.default_memory_pool().release_unused()

    return number_documents(documents).mapInArrow(pack_partition, PACKED_SCHEMA)


def assign_to_sequences(
    lengths: np.ndarray, capacity: int, cost_model: AttentionCost
) -> np.ndarray:
    """Bin-pack items of at most ``capacity`` tokens into the minimum number of sequences.

    Items are assigned longest first, each to the lowest-cost sequence with enough free space. An
    item that fits nowhere is split: it fills the sequence with the most free space, and the
    remainder is requeued. Returns rows of
    ``(item, start in the item, length, sequence, offset in the sequence)``, sorted by item and
    start.
    """
    items = [(-length, item, 0) for item, length in enumerate(lengths.tolist())]
    heapq.heapify(items)
    n_sequences = -(-int(lengths.sum()) // capacity)
    free_space = [capacity] * n_sequences
    sequence_costs = [0.0] * n_sequences
    # Item lengths never increase, so a sequence that fits this item also fits any later one.
    space_heap = [(-capacity, sequence) for sequence in range(n_sequences)]
    cost_heap: list[tuple[float, int]] = []
    assignments = []
    while items:
        neg_length, item, start = heapq.heappop(items)
        length = -neg_length
        while space_heap and free_space[space_heap[0][1]] >= length:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (sequence_costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        if length > free_space[sequence]:
            heapq.heappush(
                items,
                (free_space[sequence] - length, item, start + free_space[sequence]),
            )
            length = free_space[sequence]
        assignments.append(
            (item, start, length, sequence, capacity - free_space[sequence])
        )
        free_space[sequence] -= length
        sequence_costs[sequence] += cost_model(length)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
    return np.array(sorted(assignments), np.int64).reshape(-1, 5)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with token ``ids``, appending ``end_id`` to each document."""
    for batch in rebatch_by_size(batches, "text", 1 << 21):
        pre_tokens, pre_token_offsets = bpe.split_coded(batch["text"])
        encoded = bpe.recall(pre_tokens.dictionary).take(pre_tokens.indices)
        token_offsets = encoded.offsets.to_numpy()[pre_token_offsets]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], end_id)
        id_lists = list_array(ids, token_offsets + np.arange(len(token_offsets)))
        yield batch.drop_columns("text").append_column("ids", id_lists)


def _iter_pools(
    batches: Iterator[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.RecordBatch]:
    pool: list[pa.RecordBatch] = []
    for batch in batches:
        pool.append(batch)
        if sum(len(buffered["ids"].values) for buffered in pool) >= min_tokens:
            yield pa.concat_batches(pool)
            pool = []
    if pool:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch,
    capacity: int,
    cost_model: AttentionCost,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_lengths = pool["ids"].value_lengths().to_numpy().astype(np.int64)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = run_indices(chunk_counts)
    chunk_start = capacity * concat_ranges(0, chunk_counts)
    chunk_length = np.minimum(doc_lengths[doc_indices] - chunk_start, capacity)
    chunk, start, length, sequence, offset = assign_to_sequences(
        chunk_length, capacity, cost_model
    ).T
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_indices[chunk]),
            "doc_number": pool["doc_number"].take(doc_indices[chunk]),
            "doc_tokens": doc_lengths[doc_indices[chunk]],
            "start": chunk_start[chunk] + start,
            "length": length,
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": cost_model(length.astype(float)),
            "ids": binary_array(
                pool["ids"].flatten().to_numpy(), lengths_to_offsets(length)
            ),
        }
    )
