"""Tokenize text with a `tokenizers` file, encoding each distinct word in a chunk only once."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfscope.llm.arrays import to_binary_array, to_flat_bytes
from shelfscope.llm.tasks import chunk_slices, convert_column

_CHUNK_BYTES = 4 << 20
_CALL_BYTES = 16 << 10
_CACHE_BYTES = 40 << 20


def tokenize(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Replace `text` with `token_ids`, packed as little-endian 32-bit integers.

    Null text is treated as empty. No special tokens are added, and any that appear in the input
    are encoded as plain text. Nothing is truncated. Other columns pass through, but an existing
    `token_ids` column is replaced.
    """
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    return convert_column(
        docs,
        "text",
        lambda texts: [broadcast_encoder.value.encode(texts)],
        "token_ids binary",
        _CHUNK_BYTES,
    )


class _Encoder:
    """A tokenizer wrapper that caches packed token ids per word."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = self._ids = pa.array([], pa.binary())
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        # A word's token ids are independent of its context only under these conditions.
        self._by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = to_flat_bytes(texts)
        is_boundary = (
            _word_bounds(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids, id_bounds = to_flat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_bounds[np.searchsorted(bounds, text_bounds)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct `words`, caching them for later chunks."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_each(misses[chunk])
            for chunk in chunk_slices(misses, _CALL_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        # Release the old cache buffers, which are slightly too small to be reused.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, "<u4"), bounds)


def _word_bounds(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the ByteLevel regex splits regardless of wider context.

    It always splits before a space or line feed that follows a visible character, and after a
    single line feed between two visible characters. Here, visible means printable ASCII or a
    two-byte UTF-8 character from U+00C0 onward.
    """
    is_ascii = (data > 0x20) & (data < 0x7F)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = is_ascii.copy()
    is_line_feed = data == 0x0A
    ends_visible[1:] |= is_lead_byte[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((data == 0x20) | is_line_feed)[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & is_line_feed[1:-1] & (is_ascii | is_lead_byte)[2:]
    )
    return is_boundary
