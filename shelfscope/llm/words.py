"""Vectorized NumPy tokenization of text batches, with 64-bit word and n-gram hashes.

A word is a maximal run of characters other than ASCII whitespace.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_bounds, cells, to_flat_bytes

# SplitMix64 increment and multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_array(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array column, matching the `Words` tokenization."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in log(width) doubling steps."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words at each position. N-grams may cross text boundaries."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix(left * _GOLDEN_GAMMA + right)
    )


class Words:
    """A tokenized batch of texts, where word i is `data[starts[i]:ends[i]]`.

    `data` holds each text followed by one space. `bounds` and `byte_bounds` hold each text's word
    offsets and byte offsets, respectively.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = to_flat_bytes(texts)
        self.data = np.insert(data, bounds[1:], ord(" "))
        self.byte_bounds = bounds + np.arange(len(bounds))
        in_word = (self.data != ord(" ")) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed by mixing and summing its 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = cells(chunk_counts)
        offsets = self.starts[word_idx] + 8 * chunk_idx
        bytes_left = (self.ends[word_idx] - offsets).astype(np.uint64)
        chunks = uint64_view[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(
            mix(chunks + bytes_left * _GOLDEN_GAMMA),
            lengths_to_bounds(chunk_counts)[:-1],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window within a text, and per-text bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        text_idx, positions = cells(counts)
        return self.bounds[text_idx] + positions, lengths_to_bounds(counts)

    def window_kinds(self, width: int) -> np.ndarray:
        """Assign sequential IDs to `windows`, reusing the ID for duplicates within a text."""
        window_starts, bounds = self.windows(width)
        text_idx = cells(np.diff(bounds))[0].astype(np.uint64)
        keys = (
            sequence_hashes(self.hashes, width)[window_starts]
            + text_idx * _GOLDEN_GAMMA
        )
        return pa.array(keys).dictionary_encode().indices.to_numpy()

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct `width`-word shingle hashes, and per-text bounds.

        A text with fewer than `width` words yields a single shingle, or none if it has no words.
        """
        text_idx, positions = cells(self.counts)
        padded_bounds = lengths_to_bounds(self.counts + width)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[padded_bounds[text_idx] + positions] = self.hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, positions = cells(counts)
        shingles = sequence_hashes(padded, width)[padded_bounds[text_idx] + positions]
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first], lengths_to_bounds(is_first)[bounds]
