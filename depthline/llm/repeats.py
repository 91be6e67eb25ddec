"""Exact substring deduplication by finding equal adjacent entries in a distributed suffix array.

Suffixes are compared on their first ``length`` bytes. A suffix's *anchor* (its minimizer) is the
minimum hash over the half-length substrings of those bytes, so equal suffixes have the same anchor.
Consecutive suffixes usually share an anchor and are shuffled together as one text *segment*.

1. Shuffle only the anchors. A suffix whose anchor occurs once cannot be repeated.
2. Bucket the remaining segments by anchor, processing each distinct text once.
3. Sort each bucket's suffixes with :mod:`depthline.llm.suffix_sort`.
4. Salt skewed buckets into separately sorted parts, then compare their distinct suffixes by digest.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions import let
from depthline.llm.arrays import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from depthline.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    rebatch_by_size,
    list_array,
    rebatch_by_group,
)
from depthline.llm.frames import Lookup, nest_row, prepare_for_udf, unnest_row
from depthline.llm.suffix_sort import HashedText, sort_suffixes
from depthline.session import checkpoint_to_shared_storage

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BATCHES_PER_CHUNK = 6
_SUFFIX_BATCH_SIZE = 1 << 15
_MAX_SUFFIXES_PER_SEGMENT = 256


@dataclass(frozen=True)
class _SuffixSegments:
    """Runs of consecutive suffixes sharing an anchor, with their source rows and byte ranges."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    # Whether the anchor occurs more than once in the segment, indicating a possible self-match.
    periodic: np.ndarray


@dataclass(frozen=True)
class SuffixSearch:
    """Search for repeated ``length``-byte substrings. ``part_pieces`` does not affect results."""

    length: int = 200
    part_pieces: int = 2048

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield segment metadata for ``(text_hash, bytes)`` rows, without the segment bytes.

        Segments whose anchor recurs within a chunk of batches are marked ``shared`` up front. Only
        the first keeps the anchor as its ``key``, so frequent passages do not skew the shuffle.
        """

        def get_segment_metadata(batch: pa.RecordBatch) -> np.ndarray:
            segments = self._pieces(batch["bytes"])
            text_hash = batch["text_hash"].to_numpy()[segments.row]
            span = segments.start << 32 | segments.end
            return np.stack([segments.anchor, segments.periodic, text_hash, span])

        for chunk in batched(map(get_segment_metadata, batches), _BATCHES_PER_CHUNK):
            anchor, periodic, text_hash, span = np.concatenate(chunk, axis=1)
            _, first_idx, counts = np.unique(
                anchor, return_index=True, return_counts=True
            )
            key = splitmix64((text_hash + np.arange(len(anchor))).view(np.uint64)).view(
                np.int64
            )
            key[first_idx] = anchor[first_idx]
            is_shared = np.ones(len(key), bool)
            is_shared[first_idx] = counts + periodic[first_idx] > 1
            yield pa.record_batch(
                {"key": key, "shared": is_shared, "text_hash": text_hash, "span": span}
            )

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split ``(digest, copied, start, bytes)`` spans into segments keyed by ``anchor``."""
        for batch in rebatch_by_size(batches, "bytes"):
            segments = self._pieces(batch["bytes"])
            data, offsets = to_bytes_and_offsets(batch["bytes"])
            sizes = segments.end - segments.start
            segment_bytes = data[
                concat_ranges(offsets[segments.row] + segments.start, sizes)
            ]
            yield pa.record_batch(
                {
                    "anchor": segments.anchor,
                    "digest": batch["digest"].take(segments.row),
                    "copied": batch["copied"].take(segments.row),
                    "start": batch["start"].to_numpy()[segments.row] + segments.start,
                    "bytes": binary_array(segment_bytes, lengths_to_offsets(sizes)),
                }
            )

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes in each ``(anchor, part)`` group and yield the ``repeated`` spans.

        Each part of a salted bucket also yields a ``suffix`` digest per distinct suffix, for
        matching across parts.
        """
        for batch, bounds in rebatch_by_group(
            rebatch_by_size(batches, "bytes"), ("anchor", "part")
        ):
            data, offsets = to_bytes_and_offsets(batch["bytes"])
            counts = np.diff(offsets) - self.length + 1
            buckets = np.repeat(run_indices(np.diff(bounds)), counts)
            text = HashedText(data, self.length)
            suffixes, equals_next = sort_suffixes(
                text, concat_ranges(offsets[:-1], counts), buckets
            )
            equals_prev = np.roll(equals_next, 1)

            segment_ids = run_indices(np.diff(offsets))
            is_duplicate, is_salted = (
                np.asarray(batch[name]) for name in ("copied", "split")
            )
            repeated = np.zeros(len(data), bool)
            repeated[suffixes] = (
                equals_next | equals_prev | is_duplicate[segment_ids[suffixes]]
            )
            runs = run_offsets(repeated, segment_ids)
            first_pos = runs[:-1][repeated[runs[:-1]]]
            last_pos = runs[1:][repeated[runs[:-1]]] - 1
            distinct = suffixes[~equals_prev & is_salted[segment_ids[suffixes]]]
            digests = [
                _digest_bytes(data[pos : pos + self.length])
                for pos in distinct.tolist()
            ]

            first_pos = np.append(first_pos, distinct)
            last_pos = np.append(last_pos, distinct)
            rows = segment_ids[first_pos]
            shift = batch["start"].to_numpy()[rows] - offsets[rows]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    "span": (first_pos + shift) << 32
                    | (last_pos + shift + self.length),
                    "repeated": repeated[first_pos],
                    "suffix": pa.array(
                        [None] * (len(rows) - len(digests)) + digests, pa.binary()
                    ),
                }
            )

    def _pieces(self, texts: pa.Array) -> _SuffixSegments:
        data, offsets = to_bytes_and_offsets(texts)
        segments = [np.empty((5, 0), np.int64)]
        for base in range(0, len(data) - self.length + 1, _SUFFIX_BATCH_SIZE):
            anchor, pos = self._anchors(
                data[base : base + _SUFFIX_BATCH_SIZE + self.length - 1]
            )
            batch_rows = slice(*np.searchsorted(offsets, [base, base + len(anchor)]))
            bounds = np.union1d(run_offsets(anchor), offsets[batch_rows] - base)
            n_segments = -(-np.diff(bounds) // _MAX_SUFFIXES_PER_SEGMENT)
            first = np.repeat(
                bounds[:-1], n_segments
            ) + _MAX_SUFFIXES_PER_SEGMENT * concat_ranges(0, n_segments)
            row = np.searchsorted(offsets, base + first, "right") - 1
            last = np.append(first[1:], len(anchor)) - 1
            last = np.minimum(last, offsets[row + 1] - self.length - base)
            row, first, last = (values[first <= last] for values in (row, first, last))
            start = base + first - offsets[row]
            end = base + last + self.length - offsets[row]
            segments.append(
                np.stack([row, start, end, anchor[first], pos[first] != pos[last]])
            )
        return _SuffixSegments(*np.concatenate(segments, axis=1))

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and its first position for each suffix of at least ``length`` bytes."""
        anchor_length = (self.length + 1) // 2
        hashes = splitmix64(
            HashedText(data, self.length).substring_hashes(anchor_length)
        )
        hashes = hashes.view(np.int64)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes))
        width = 1
        window_size = self.length - anchor_length + 1
        while step := min(width, window_size - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        positions = rolling_min & 0xFFFFFFFF
        return hashes[positions], positions


def mark_repeats(
    documents: DataFrame, search: SuffixSearch = SuffixSearch()
) -> DataFrame:
    """Add the repeated ``spans`` of each row's ``text``, and the ``kept`` bytes outside them.

    A byte of the UTF-8 text is repeated if it lies in a ``search.length``-byte substring that also
    occurs at another position, in any row. All occurrences are marked, and they may overlap. Spans
    are the maximal runs of repeated bytes, as sorted ``(start, end)`` offsets.

    Null and empty texts have empty ``spans`` and ``kept``. Long texts are not truncated. Only text
    is compared, so ids may be null or duplicated, and duplicate rows count as repeats. Existing
    columns with the same names are overwritten. Empty input returns an empty result.
    """
    return unnest_row(_with_repeat_spans(documents, search), "spans", "kept")


def remove_repeats(
    documents: DataFrame, search: SuffixSearch = SuffixSearch()
) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from each row's ``text``.

    Characters partially covered by a span are removed too. Fully repeated rows are dropped. Rows
    without spans, including null and empty texts, and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remaining = map(_outside, texts.to_pylist(), spans.to_pylist())
        texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining
        ]
        return pa.array(texts, pa.string())

    has_repeats = F.size("spans") > 0
    cleaned = remove_spans(
        F.when(has_repeats, _text_to_binary(F.col("row.text"))), "spans"
    )
    rows = _with_repeat_spans(documents, search).select(
        "row", "spans", F.explode(F.array(cleaned)).alias("cut")
    )
    text = F.when(has_repeats, F.col("cut")).otherwise(F.col("row.text"))
    filtered_rows = rows.filter(~has_repeats | (F.col("cut") != ""))
    return unnest_row(
        filtered_rows.select(F.col("row").withField("text", text).alias("row"))
    )


def build_keyed_segments(hashed_texts: DataFrame, search: SuffixSearch) -> DataFrame:
    """Apply :meth:`SuffixSearch.anchors` to a ``(text_hash, bytes)`` DataFrame.

    A segment's shuffle key depends on the texts read before it, so partitions are sorted first for
    determinism. Otherwise a retried task could route a segment to a task that has already finished.
    """
    return hashed_texts.sortWithinPartitions("text_hash", "bytes").mapInArrow(
        search.anchors, "key long, shared boolean, text_hash long, span long"
    )


def _with_repeat_spans(documents: DataFrame, search: SuffixSearch) -> DataFrame:
    if search.length < 1:
        raise ValueError("length must be positive")
    texts = prepare_for_udf(documents).select(
        _text_to_binary(F.col("text")).alias("bytes")
    )
    candidates = _find_candidate_spans(
        texts.filter(F.length("bytes") >= search.length), search
    )
    spans = _merged(_find_repeated_spans(candidates, search), "digest")
    rows = spans.join_to(
        nest_row(documents, digest=_digest_column(_text_to_binary(F.col("text")))),
        "digest",
        "left",
    )
    rows = rows.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))

    def remove_spans(data: Column) -> Column:
        # Spark strings can hold arbitrary bytes, so the parts can be concatenated as strings.
        parts = F.zip_with(
            F.array_prepend(F.col("spans.end"), 0),
            F.array_append(F.col("spans.start"), F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return rows.withColumn(
        "kept", let(_text_to_binary(F.col("row.text")), remove_spans)
    )


def _find_candidate_spans(texts: DataFrame, search: SuffixSearch) -> DataFrame:
    """Return each distinct text's candidate repeats as ``(digest, copied, start, bytes)``."""
    # Hash collisions are harmless: colliding texts only gain each other's candidate spans.
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("bytes"))
    anchors = build_keyed_segments(hashed_texts, search)
    is_shared = F.col("shared") | (F.count("*").over(Window.partitionBy("key")) > 1)
    candidates = _merged(
        anchors.withColumn("shared", is_shared).filter("shared"), "text_hash"
    )
    span_bytes = F.substring("bytes", F.col("start") + 1, F.col("end") - F.col("start"))
    return checkpoint_to_shared_storage(
        candidates.join_to(hashed_texts, "text_hash")
        .withColumn("digest", _digest_column(F.col("bytes")))
        .select("digest", "bytes", F.inline("spans"))
        .groupBy("digest", "start", span_bytes.alias("bytes"))
        .agg((F.count("*") > 1).alias("copied"))
    )


def _find_repeated_spans(candidates: DataFrame, search: SuffixSearch) -> DataFrame:
    segments = candidates.mapInArrow(
        search.pieces,
        "anchor long, digest binary, copied boolean, start long, bytes binary",
    )
    # Cap the number of parts at sqrt(segments), because every part may emit the same suffix.
    n_parts = F.ceil(F.least(F.count("*") / search.part_pieces, F.sqrt(F.count("*"))))
    hot_keys = Lookup.of(
        segments.groupBy("anchor").agg(n_parts.alias("parts")).filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("digest", "start"), F.coalesce("parts", F.lit(1)))
    spans = checkpoint_to_shared_storage(
        hot_keys.join_to(segments, "anchor", "left")
        .withColumns({"part": salt, "split": F.col("parts").isNotNull()})
        .drop("parts")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(
            search.repeats, "digest binary, span long, repeated boolean, suffix binary"
        )
    )
    cross_part_repeats = (
        spans.filter(F.col("suffix").isNotNull())
        .withColumn("repeated", F.count("*").over(Window.partitionBy("suffix")) > 1)
        .filter("repeated")
    )
    return spans.filter(F.col("suffix").isNull()).union(cross_part_repeats)


def _merged(spans: DataFrame, key: str) -> Lookup:
    """Merge overlapping or adjacent spans per key. Each input ``span`` is ``start << 32 | end``."""

    @F.arrow_udf(_SPANS_TYPE)
    def merge_spans(packed: pa.Array) -> pa.Array:
        row = pc.list_parent_indices(packed).to_numpy().astype(np.int64) << 32
        values = packed.flatten().to_numpy()
        start = row | values >> 32
        max_end = np.maximum.accumulate(row | values & 0xFFFFFFFF)
        is_start = np.append(True, start[1:] > max_end[:-1])
        bounds = [
            pos.astype(np.int32)
            for pos in (start[is_start], max_end[np.roll(is_start, -1)])
        ]
        offsets = np.searchsorted(row[is_start] >> 32, np.arange(len(packed) + 1))
        return list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)

    grouped = spans.groupBy(key).agg(F.sort_array(F.collect_set("span")).alias("spans"))
    return Lookup.of(
        grouped.withColumn("spans", merge_spans("spans")), 96 + 32 * F.size("spans")
    )


def _outside(data: bytes | None, spans: list[dict]) -> list[bytes]:
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        None,
    ]
    return [(data or b"")[start:end] for start, end in batched(bounds, 2)]


def _text_to_binary(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _digest_column(data: Column) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _digest_bytes(data: np.ndarray) -> bytes:
    return hashlib.sha256(data).digest()[:16]
