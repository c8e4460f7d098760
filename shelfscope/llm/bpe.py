"""Byte-level BPE as a tree reduction: encode each half of a text, then re-encode the boundary.

Encodings form a monoid: `join(encode(a), encode(b)) == encode(a + b)`, with the empty encoding as
the identity. A join re-encodes a window around the boundary, doubling it until everything outside
is provably unaffected. This happens at two levels:

- Pre-tokenization matches. The split pattern has no lookbehind, and appended text can change only
  the last two matches. Once a stable match ends where an old one did, all later matches are valid.
- Tokens within a match. A token sequence is the encoding of its bytes if and only if each adjacent
  pair is the encoding of its own bytes, because the first merge across a boundary would also occur
  in the pair alone. A window is therefore wide enough once its first and last tokens are unchanged.

Token IDs are packed as little-endian unsigned 32-bit integers, matching the training shard format.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate
from operator import add
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfscope.llm.arrays import to_flat_bytes
from shelfscope.llm.tasks import convert_column

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_split = regex.compile(SPLIT_PATTERN).findall
_OPEN_MATCHES = 2
_CACHED_MATCHES = 1_000_000
_CACHED_MATCH_CHARS = 48

# A text's split pattern matches and the packed token IDs of each match.
Encoding = tuple[list[str], list[bytes]]


def encode(docs: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Replace `text_col` with packed `token_ids`, which are empty for null or empty text.

    Rows are encoded independently. Other columns pass through unless they share the output's name.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    return convert_column(
        docs,
        text_col,
        lambda texts: [_map_to_binary(broadcast_codec.value.encode, texts)],
        "token_ids binary",
    )


def decode(
    encoded: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Replace the packed token IDs in `ids_col` with `decoded` bytes, treating null as empty."""
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)
    return convert_column(
        encoded,
        ids_col,
        lambda ids: [_map_to_binary(broadcast_codec.value.decode, ids)],
        "decoded binary",
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, returning both `token_ids` and `decoded`."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _map_to_binary(broadcast_codec.value.encode, texts)
        return [ids, _map_to_binary(broadcast_codec.value.decode, ids)]

    return convert_column(
        docs, text_col, encode_and_decode, "token_ids binary, decoded binary"
    )


def _map_to_binary(convert: Callable, values: pa.Array) -> pa.Array:
    return pa.array(map(convert, values.to_pylist()), pa.binary())


def _tree_reduce(
    items: Sequence, leaf_size: int, map_leaf: Callable, combine: Callable
):
    if len(items) <= leaf_size:
        return map_leaf(items)
    middle = len(items) // 2
    return combine(
        _tree_reduce(items[:middle], leaf_size, map_leaf, combine),
        _tree_reduce(items[middle:], leaf_size, map_leaf, combine),
    )


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its ID and its merge priority.

    The leaf sizes control where recursive splitting stops and do not affect the output.
    """

    def __init__(
        self, ranks: dict[bytes, int], leaf_chars: int = 1024, leaf_bytes: int = 32
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = ranks
        self._leaf_chars = leaf_chars
        self._leaf_bytes = leaf_bytes
        self._ids_of = _TokenCache(self._encode_match)

    @classmethod
    def from_file(cls, path: str | Path, **leaf_sizes: int) -> BytePairCodec:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(ranks, **leaf_sizes)

    def encode(self, text: str) -> bytes:
        return b"".join(
            _tree_reduce(text, self._leaf_chars, self.encode_leaf, self.join)[1]
        )

    def decode(self, token_ids: bytes) -> bytes:
        return _tree_reduce(
            np.frombuffer(token_ids, "<u4"), self._leaf_chars, self._spell, add
        )

    def encode_leaf(self, text: str) -> Encoding:
        matches = _split(text)
        return matches, list(map(self._ids_of.__getitem__, matches))

    def join(self, left: Encoding, right: Encoding) -> Encoding:
        """Combine the encodings of two texts into the encoding of their concatenation."""
        (left_matches, left_ids), (right_matches, right_ids) = left, right
        left_tail = left_matches[-_OPEN_MATCHES:]
        boundary_matches, num_replaced = _resplit_boundary(
            "".join(left_tail), right_matches
        )
        halves = left_tail[-1:] + right_matches[:1]
        boundary_ids = [
            (
                self._join_match(left_ids[-1], right_ids[0])
                if len(match) > self._leaf_bytes
                and len(halves) == 2
                and match == "".join(halves)
                else self._ids_of[match]
            )
            for match in boundary_matches
        ]
        return (
            left_matches[:-_OPEN_MATCHES]
            + boundary_matches
            + right_matches[num_replaced:],
            left_ids[:-_OPEN_MATCHES] + boundary_ids + right_ids[num_replaced:],
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def _spell(self, ids: np.ndarray) -> bytes:
        return to_flat_bytes(self._tokens.take(ids))[0].tobytes()

    def _encode_match(self, match: str) -> bytes:
        content = match.encode()
        if content in self._ranks:
            return self._packed([content])
        return self._packed(
            _tree_reduce(content, self._leaf_bytes, self._merge, self._join_tokens)
        )

    def _join_match(self, left_ids: bytes, right_ids: bytes) -> bytes:
        """Combine the token IDs of a match's halves. Either may be a direct vocabulary lookup."""
        halves = (
            self._tokens.take(np.frombuffer(ids, "<u4"))
            for ids in (left_ids, right_ids)
        )
        left, right = (
            half.to_pylist() if len(half) > 1 else self._merge(half[0].as_py())
            for half in halves
        )
        content = b"".join(left + right)
        return self._packed(
            [content] if content in self._ranks else self._join_tokens(left, right)
        )

    def _packed(self, tokens: list[bytes]) -> bytes:
        return pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        lookback = lookahead = 2
        while True:
            left_tail = left[-lookback:]
            right_head = right[:lookahead]
            window = self._merge(b"".join(left_tail + right_head))
            if window[0] != left_tail[0] and lookback < len(left):
                lookback *= 2
            elif window[-1] != right_head[-1] and lookahead < len(right):
                lookahead *= 2
            else:
                return left[:-lookback] + window + right[lookahead:]

    def _merge(self, content: bytes) -> list[bytes]:
        """Apply standard BPE: merge the leftmost lowest-rank pair until no pair can be merged."""
        get_rank, size = self._ranks.get, len(content)
        # Tokens are indexed by start offset. An end of 0 marks a token merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [(get_rank(content[i : i + 2]), i, i + 2) for i in range(size - 1)]
        heap = [merge for merge in heap if merge[0] is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            for pair_start, pair_end in (prev_starts[start], stop), (start, ends[stop]):
                rank = (
                    get_rank(content[pair_start:pair_end])
                    if pair_start >= 0 and pair_end <= size
                    else None
                )
                if rank is not None:
                    heappush(heap, (rank, pair_start, pair_end))
        return [content[start : ends[start]] for start in range(size) if ends[start]]


def _resplit_boundary(
    left_tail: str, right_matches: list[str]
) -> tuple[list[str], int]:
    """Re-split the text across a boundary.

    Returns the new matches and how many leading `right_matches` they replace along with `left_tail`.
    """
    lookahead = 2 * _OPEN_MATCHES
    while True:
        window = right_matches[:lookahead]
        matches = _split(left_tail + "".join(window))
        if lookahead >= len(right_matches):
            return matches, len(right_matches)
        old_ends = accumulate(map(len, window), initial=len(left_tail))
        num_replaced_by_end = {end: count for count, end in enumerate(old_ends)}
        for count, end in enumerate(accumulate(map(len, matches[:-_OPEN_MATCHES])), 1):
            if end in num_replaced_by_end:
                return matches[:count], num_replaced_by_end[end]
        lookahead *= 2


class _TokenCache(dict):
    """Cache of token IDs for short matches.

    Evicts the newest half when full, because frequent words tend to be cached early.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, match: str) -> bytes:
        ids = self._compute(match)
        if len(self) >= _CACHED_MATCHES:
            for _ in range(_CACHED_MATCHES // 2):
                self.popitem()
        if len(match) <= _CACHED_MATCH_CHARS:
            self[match] = ids
        return ids
