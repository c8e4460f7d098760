"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021).

Greedy WordPiece matches the longest piece at the start of a word, then the longest continuation
piece, and so on. This implementation matches each word against a trie of the pieces. On a
mismatch, it follows a failure link to the node for the suffix that remains after popping the
greedy matches, and accumulates only the number of pieces popped. No byte is read twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from shelfscope.llm.arrays import lengths_to_bounds
from shelfscope.llm.tasks import make_text_udf
from shelfscope.llm.words import Words

CONTINUATION_MARK = "##"

# Node 0 is the sentinel for a missing edge. Words that cannot be tokenized end at `_UNKNOWN`.
_NO_EDGE, _UNKNOWN, _WORD_START, _CONTINUATION = range(4)
# Words up to this many bytes use vectorized traversal; the few longer ones use a scalar loop.
_LOCKSTEP_BYTES = 64
_WORD_START_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each `text`, replacing same-named columns.

    Words are split on ASCII whitespace and may have any length. A word that greedy matching cannot
    tokenize counts as one unknown token. Null or empty text yields zeros. Rows are independent.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    result_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_automaton.value.count(texts),
        result_ddl,
    )
    counts = count_udf("text")
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})


class PieceAutomaton:
    """A byte-level trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[int, int]] = [
            {},
            dict.fromkeys(range(256), _UNKNOWN),
            {},
            {},
        ]
        terminal_nodes = set()
        for root, pieces in (_WORD_START, initial_pieces), (
            _CONTINUATION,
            continuation_pieces,
        ):
            for piece in filter(None, pieces):
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self._failure, self._popped, self._closing = _build_failure_links(
            children, terminal_nodes
        )
        self._by_high_bits, self._by_low_bits = _build_edge_tables(children)

    @classmethod
    def from_pieces(cls, pieces: Iterable[str]) -> PieceAutomaton:
        """Build an automaton from a WordPiece vocabulary with `##`-prefixed continuations."""
        pieces = set(pieces)
        continuations = {
            piece for piece in pieces if piece.startswith(CONTINUATION_MARK)
        }
        return cls(
            pieces - continuations,
            (piece.removeprefix(CONTINUATION_MARK) for piece in continuations),
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        lengths = words.ends - words.starts
        nodes, pop_counts = np.zeros((2, len(lengths)), np.int64)
        short_idx = np.flatnonzero(lengths <= _LOCKSTEP_BYTES)
        short_idx = short_idx[
            np.argsort(lengths[short_idx].astype(np.uint8), kind="stable")
        ]
        short_results = self._walk_together(
            words.data, words.starts[short_idx], lengths[short_idx]
        )
        nodes[short_idx], pop_counts[short_idx] = short_results
        for word_idx in np.flatnonzero(lengths > _LOCKSTEP_BYTES):
            word_bytes = words.data[words.starts[word_idx] : words.ends[word_idx]]
            nodes[word_idx], pop_counts[word_idx] = self._walk(word_bytes)
        final_pops = self._closing[nodes]
        per_word = np.where(final_pops < 0, 1, pop_counts + final_pops), final_pops < 0
        per_text = [
            np.diff(lengths_to_bounds(values)[words.bounds]) for values in per_word
        ]
        return pa.StructArray.from_arrays([words.counts, *per_text], _COUNT_COLUMNS)

    def _child(self, node, byte):
        return self._by_low_bits[
            self._by_high_bits[16 * node + (byte >> 4)] + (byte & 15)
        ]

    def _walk(self, word: np.ndarray) -> tuple[int, int]:
        """Traverse the trie for one word and return the final node and number of pieces popped."""
        node, n_popped = _WORD_START, 0
        for byte in word.tolist():
            while (child := self._child(node, byte)) == _NO_EDGE:
                node, n_popped = self._failure[node], n_popped + self._popped[node]
            node = child
        return node, n_popped

    def _walk_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized `_walk` over many words, which must be sorted by ascending length."""
        nodes = np.full(len(starts), _WORD_START)
        pop_counts = np.zeros(len(starts), np.int64)
        for offset in range(lengths.max(initial=0)):
            first_active = np.searchsorted(lengths, offset, "right")
            node = nodes[first_active:]
            n_popped = pop_counts[first_active:]
            byte = data[starts[first_active:] + offset]
            child = self._child(node, byte)
            unmatched = np.flatnonzero(child == _NO_EDGE)
            while len(unmatched):
                n_popped[unmatched] += self._popped[node[unmatched]]
                node[unmatched] = self._failure[node[unmatched]]
                child[unmatched] = self._child(node[unmatched], byte[unmatched])
                unmatched = unmatched[child[unmatched] == _NO_EDGE]
            node[:] = child
        return nodes, pop_counts


def sentencepiece_vocabulary(path: str | Path) -> list[str]:
    """Convert a SentencePiece model's vocabulary to WordPiece format.

    Single-character continuation pieces are also added as word-initial pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(_WORD_START_MARK)
        if (
            stripped
            and _WORD_START_MARK not in stripped
            and not stripped.startswith(CONTINUATION_MARK)
        ):
            if stripped != piece or len(stripped) == 1:
                pieces.add(stripped)
            if stripped == piece:
                pieces.add(CONTINUATION_MARK + stripped)
    return sorted(pieces)


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> list[np.ndarray]:
    """Compute each node's failure link, failure pop count and end-of-word pop count.

    The end-of-word count is -1 for unknown words. Failure links point to shallower nodes, so nodes
    are visited in breadth-first order.
    """
    failure_links, pop_counts, final_pops = (
        [value] * len(children) for value in (_UNKNOWN, 0, -1)
    )
    final_pops[_CONTINUATION] = 0
    queue = [_WORD_START, _CONTINUATION]
    for parent in queue:
        for byte, node in children[parent].items():
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _CONTINUATION, 1
            else:
                fallback = failure_links[parent]
                n_popped = pop_counts[parent]
                while byte not in children[fallback]:
                    fallback, n_popped = (
                        failure_links[fallback],
                        n_popped + pop_counts[fallback],
                    )
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    n_popped,
                )
            if final_pops[failure_links[node]] >= 0:
                final_pops[node] = pop_counts[node] + final_pops[failure_links[node]]
            queue.append(node)
    return [np.array(values) for values in (failure_links, pop_counts, final_pops)]


def _build_edge_tables(children: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Build a two-level, nibble-indexed transition table, 1/8 the size of a byte-indexed one."""
    edges = [
        (node, *edge)
        for node, outgoing in enumerate(children)
        for edge in outgoing.items()
    ]
    node, byte, child = np.array(edges).T
    used_slots, row_idx = np.unique(16 * node + (byte >> 4), return_inverse=True)
    by_high_bits = np.zeros(16 * len(children), np.int32)
    by_high_bits[used_slots] = 16 * np.arange(1, len(used_slots) + 1)
    by_low_bits = np.full(16 * (len(used_slots) + 1), _NO_EDGE, np.int32)
    by_low_bits[16 * (row_idx + 1) + (byte & 15)] = child
    return by_high_bits, by_low_bits
