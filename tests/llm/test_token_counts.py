"""Tests that token counts match the reference tokenizer library."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm import queries
from depthline.llm.pretokens import ByteBpe
from depthline.llm.token_counts import count_tokens
from tests.llm.building import (
    collect_row_counts,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

FRAGMENTS = [
    *"'strevmldS1!é中½ \n\t\x00\x1c\x85\xa0 ́😀",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=12).map("".join)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's   done.\n\n'Tis <|endoftext|> they'll say ½"),
    (3, "It's   done.\n\n'Tis <|endoftext|> they'll say ½"),
    (3, "another text under the same id"),
    (None, "no id"),
    (4, generate_text(1, 60_000)),
    (5, "x" * 20_000),
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(Path(queries.tokenizer_path()).read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_pre_token_encoding_matches_full_text_encoding(bpe, encode, texts):
    pre_tokens, offsets = bpe.split(pa.array(texts))
    ids = bpe.encode(pre_tokens)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].flatten().to_pylist() == encode(text)


def test_cache_eviction_does_not_change_token_ids(bpe, monkeypatch):
    monkeypatch.setattr("depthline.llm.pretokens._REMEMBERED_BYTES", 5000)
    for seed in range(10):
        unique_pre_tokens = bpe.split(pa.array([generate_text(seed, 100, "abc")]))[
            0
        ].unique()
        assert bpe.recall(unique_pre_tokens) == bpe.encode(unique_pre_tokens)


@pytest.mark.parametrize("max_common", [0, 300, 500_000])
def test_edge_case_counts_are_independent_of_broadcast_size(spark, encode, max_common):
    documents_df = with_clashing_columns(make_texts_df(spark, EDGE_CASE_ROWS))
    counts_df = count_tokens(documents_df, queries.tokenizer_path(), max_common)
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_recorded_documents(spark, recorded_dir, recorded_documents, encode):
    counts = [(row, len(encode(row["text"]))) for row in recorded_documents]
    assert collect_row_counts(queries.token_counts(spark, recorded_dir)) == Counter(
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row, count in counts
    )


def test_table_without_tokens_returns_zero_counts(spark):
    documents_df = make_texts_df(spark, [(1, None), (2, ""), (None, None)])
    counts_df = count_tokens(documents_df, queries.tokenizer_path())
    assert collect_row_counts(counts_df) == Counter(
        [(1, 0, 0), (2, 0, 0), (None, 0, 0)]
    )


def test_shuffles_only_for_join_and_aggregation(spark):
    counts_df = count_tokens(
        make_texts_df(spark, EDGE_CASE_ROWS[:6]), queries.tokenizer_path()
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    )


def test_empty_table(spark):
    assert (
        count_tokens(make_texts_df(spark, []), queries.tokenizer_path()).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_texts_df(spark, []), path)
