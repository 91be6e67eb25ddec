"""Per-document token counts, computed without materialising each document's token ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import lengths_to_offsets, run_indices
from depthline.llm.batches import rebatch_by_size, list_array, chunk_slices
from depthline.llm.frames import prepare_for_udf, number_documents, sanitize_text
from depthline.llm.pretokens import ByteBpe, broadcast_tokenizer
from depthline.session import checkpoint_to_shared_storage

_MAX_COMMON_PRETOKEN_BYTES = 32
_PARTIAL_COUNTS_SCHEMA = (
    "doc_number long, doc_id long, n_bytes long, common_tokens long,"
    " rare array<struct<pre_token: binary, times: long>>"
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``(doc_id, text)`` row.

    Each distinct pre-token in the corpus is encoded once. Its subword count is joined to each
    document's pre-token frequencies and summed. Up to ``max_common`` of the most frequent short
    pre-tokens are broadcast and summed map-side. Only the rest are shuffled, which avoids skew from
    frequent words. The value of ``max_common`` does not affect the counts.

    No special tokens are added, but one that appears literally in a text counts as that token. Null
    and empty texts have zero bytes and tokens, and long texts are not truncated. Rows are counted
    independently, including duplicate rows and rows with null or duplicate ids. Other columns are
    ignored. Empty input returns an empty result.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    vocabulary = checkpoint_to_shared_storage(
        prepare_for_udf(documents)
        .select(sanitize_text("text"))
        .mapInArrow(partial(_count_pretokens, tokenizer), "pre_token binary, uses long")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_add_subword_counts, tokenizer),
            "pre_token binary, uses long, pieces int",
        )
    )
    is_common = _is_common(vocabulary, max_common)
    common_vocabulary = (
        vocabulary.filter(is_common).drop("uses").toArrow().combine_chunks()
    )
    common_broadcast = documents.sparkSession.sparkContext.broadcast(common_vocabulary)
    partial_counts = number_documents(documents).mapInArrow(
        partial(_count_common_tokens, tokenizer, common_broadcast),
        _PARTIAL_COUNTS_SCHEMA,
    )
    return _add_rare_token_counts(
        partial_counts, vocabulary.filter(~is_common).drop("uses")
    )


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Build a filter for up to ``limit`` short pre-tokens, with a power-of-two frequency cutoff."""
    is_short = F.octet_length("pre_token") <= _MAX_COMMON_PRETOKEN_BYTES
    frequency_bucket = F.floor(F.log2("uses"))
    histogram = vocabulary.filter(is_short).groupBy(frequency_bucket).count().collect()
    min_bucket, cumulative_count = 64, 0
    for bucket, count in sorted(histogram, reverse=True):
        cumulative_count += count
        if cumulative_count <= limit:
            min_bucket = bucket
    return is_short & (frequency_bucket >= min_bucket)


def _add_rare_token_counts(
    partial_counts: DataFrame, subword_counts: DataFrame
) -> DataFrame:
    """Join rare pre-tokens to their subword counts and add them to each document's total."""
    # Carry document-level fields on the first exploded row only.
    metadata = F.when(
        F.zeroifnull("pos") == 0, F.struct("doc_id", "n_bytes", "common_tokens")
    )
    # Documents without rare pre-tokens get a unique placeholder join key that is not valid UTF-8.
    placeholder_key = F.concat(
        F.lit(b"\xff"), F.col("doc_number").cast("string").cast("binary")
    )
    frequencies = partial_counts.select("*", F.posexplode_outer("rare")).select(
        "doc_number",
        metadata.alias("known"),
        F.coalesce("col.pre_token", placeholder_key).alias("pre_token"),
        "col.times",
    )
    rare_tokens = F.zeroifnull(F.sum(F.col("times") * F.col("pieces")))
    return (
        frequencies.join(subword_counts.hint("merge"), "pre_token", "left")
        .groupBy("doc_number")
        .agg(
            F.max("known.doc_id").alias("doc_id"),
            F.max("known.n_bytes").alias("n_bytes"),
            (F.max("known.common_tokens") + rare_tokens).alias("n_tokens"),
        )
        .drop("doc_number")
    )


def _count_pretokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(tokenizer.value)
    for batch in rebatch_by_size(batches, "text", 1 << 24):
        texts = batch["text"]
        pre_tokens = pa.chunked_array(
            [bpe.split(texts[chunk])[0] for chunk in chunk_slices(texts)]
        )
        yield pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "uses"]
        )


def _add_subword_counts(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(tokenizer.value)
    for batch in rebatch_by_size(batches, "pre_token"):
        yield batch.append_column(
            "pieces", bpe.encode(batch["pre_token"]).value_lengths()
        )


def _count_common_tokens(
    tokenizer: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token count from common pre-tokens and its rare pre-token frequencies."""
    bpe = ByteBpe(tokenizer.value)
    for batch in rebatch_by_size(batches, "text", 1 << 21):
        encoded, offsets = bpe.split_coded(batch["text"])
        pairs = run_indices(np.diff(offsets)) << 32 | encoded.indices.to_numpy()
        pairs, counts = np.unique(pairs, return_counts=True)
        row, dict_idx = pairs >> 32, pairs & 0xFFFFFFFF
        common_idx = pc.index_in(encoded.dictionary, common.value["pre_token"])
        n_subwords = (
            common.value["pieces"].take(common_idx).fill_null(0).to_numpy()[dict_idx]
        )
        is_rare = n_subwords == 0
        rare_counts = pa.StructArray.from_arrays(
            [encoded.dictionary.take(dict_idx[is_rare]), counts[is_rare]],
            ["pre_token", "times"],
        )
        yield pa.record_batch(
            {
                "doc_number": batch["doc_number"],
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_tokens": np.bincount(
                    row, counts * n_subwords, len(batch)
                ).astype(np.int64),
                "rare": list_array(
                    rare_counts,
                    lengths_to_offsets(np.bincount(row[is_rare], minlength=len(batch))),
                ),
            }
        )
