"""A byte-level BPE tokenizer with separate pre-tokenization and encoding steps.

The tokenizer first splits a text into *pre-tokens* (words, numbers, punctuation and whitespace),
and then encodes each one independently into subword tokens. Encoding is the expensive step, and
only needs to run once per distinct pre-token.
"""

import json
import re
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from depthline.llm.arrays import lengths_to_offsets
from depthline.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    chunk_slices,
)

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in the byte-level alphabet. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_REMEMBERED_BYTES = 1 << 24


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so that executors do not need a local copy.

    Raises ``ValueError`` unless it describes plain byte-level BPE.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["model"].get("dropout")
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


class ByteBpe:
    """A byte-level BPE tokenizer for use within a Spark task."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        remapped_bytes = np.setdiff1d(np.arange(256), _VISIBLE_BYTES)
        self._alphabet = np.arange(256, dtype="<u2")
        self._alphabet[remapped_bytes] = 0x100 + np.arange(len(remapped_bytes))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        strings = [token.content for token in added_tokens.values()]
        longest_first = sorted(strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._special_ids = dict(
            zip(self._spelt(pa.array(strings, pa.string())), added_tokens)
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._known = pa.array([], pa.binary())
        self._known_ids = self.encode(self._known)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of pre-tokens and each text's offset into it.

        Each special token is kept as a single pre-token.
        """
        data, offsets = to_bytes_and_offsets(texts)
        joined = str(data, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_bounds = np.searchsorted(byte_offsets, offsets)
        special_spans = [
            match.span()
            for start, end in pairwise(text_bounds.tolist())
            for match in self._special.finditer(joined, start, end)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_bounds] = True
        is_boundary[np.array(special_spans, np.int64)] = True
        is_start = self._cuts(code_points, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return binary_array(data, byte_offsets[starts]), np.searchsorted(
            starts, text_bounds
        )

    def split_coded(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Run :meth:`split` in chunks over large inputs and dictionary-encode the pre-tokens."""
        splits = [self.split(texts[chunk]) for chunk in chunk_slices(texts)]
        encoded = pa.concat_arrays(
            [pre_tokens for pre_tokens, _ in splits]
        ).dictionary_encode()
        return encoded, lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in splits])
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of token ids."""
        tokenize = self._tokenizer.model.tokenize
        special_ids = self._special_ids
        ids, offsets = [], [0]
        for word in self._spelt(pre_tokens):
            ids += (
                [special_ids[word]]
                if word in special_ids
                else [token.id for token in tokenize(word)]
            )
            offsets.append(len(ids))
        return list_array(np.array(ids, np.uint32), np.array(offsets))

    def recall(self, unique_pre_tokens: pa.Array) -> pa.Array:
        """Like :meth:`encode`, but caches recent results. The pre-tokens must be distinct."""
        input_indices = (
            pc.index_in(self._known, unique_pre_tokens).fill_null(-1).to_numpy()
        )
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.filter(input_indices >= 0)
            self._known_ids = self._known_ids.filter(input_indices >= 0)
            input_indices = input_indices[input_indices >= 0]
        cache_indices = np.full(len(unique_pre_tokens), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = unique_pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, self.encode(cache_misses)])
        return self._known_ids.take(cache_indices)

    def _spelt(self, strings: pa.Array) -> list[str]:
        """Map strings to the byte-level alphabet, which has one character per byte and no space."""
        data, offsets = to_bytes_and_offsets(strings)
        delimited = np.insert(self._alphabet[data], offsets[1:], ord(" "))
        return str(delimited, "utf-16-le").split(" ")[:-1]

    def _cuts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions. Pre-tokens never cross a given boundary."""
        char_classes = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, it becomes the
        # word's prefix.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unseen = np.flatnonzero(char_classes == _UNSEEN)
        for code_point in np.unique(code_points[unseen]).tolist():
            self._kinds[code_point] = self._probe(chr(code_point))
        char_classes[unseen] = self._kinds[code_points[unseen]]
        return char_classes

    def _probe(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode version may differ from Python's."""
        for char_class, prefix in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(prefix + character))
                == 1
            ):
                return char_class
        return _BLANK
