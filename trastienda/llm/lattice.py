"""Viterbi decoding and transfer matrices for subword piece lattices in the max-plus semiring.

The *state* of a path at a boundary is the piece covering the character at that boundary, stored as
(lookback, length), where lookback is the distance back to the start of the piece. A chunk's
transfer matrix holds the best path weight from each entry state to each exit state. Max-plus
products of these matrices are associative.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.arrays import (
    slice_by_size,
    make_list_array,
    offsets,
    find_run_boundaries,
)
from trastienda.llm.vocabulary import Vocabulary

# SentencePiece encodes a space as this marker. Within a piece, it never follows a non-marker.
WORD_MARKER = "▁"
_WORD_START_PATTERN = f"(?<=[^{WORD_MARKER}])(?={WORD_MARKER})"
_WHOLE_WORDS_PATTERN = re.compile(
    f"{_WORD_START_PATTERN}.*{_WORD_START_PATTERN}", re.DOTALL
)

_MAX_BATCH_BYTES = 1 << 18
_MAX_CACHE_BYTES = 1 << 23


class Lattice:
    """Viterbi forward pass vectorised over a batch of strings, advancing one position per step.

    `first_piece_lengths` optionally fixes the length of each string's first piece; 0 allows any.
    For each matched piece, `lanes` holds the index of its string, `starts` and `ends` its offsets
    in that string, and `totals` the weight of the best path ending with it.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        strings: list[str],
        first_piece_lengths: Sequence[int] = (),
    ):
        self._vocabulary = vocabulary
        string_lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        string_offsets = offsets(string_lengths)
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
        string_indices = np.repeat(np.arange(len(string_lengths)), string_lengths)
        positions = np.arange(len(code_points)) - string_offsets[string_indices]
        starts, ids = vocabulary.matches(
            code_points, string_lengths[string_indices] - positions
        )
        if first_piece_lengths:
            required_lengths = np.array(first_piece_lengths)[string_indices[starts]] * (
                positions[starts] == 0
            )
            allowed = (required_lengths == 0) | (
                required_lengths == vocabulary.lengths[ids]
            )
            starts, ids = starts[allowed], ids[allowed]

        ends = positions[starts] + vocabulary.lengths[ids]
        order = np.argsort(
            ends.astype(np.min_scalar_type(string_lengths.max())), kind="stable"
        )
        starts = starts[order]
        ids = ids[order]
        self.ends = ends[order]
        self.lanes = string_indices[starts]
        self.starts = positions[starts]
        self._origins = string_offsets + np.arange(len(string_offsets))
        self._forward(ids)

    def _forward(self, ids: np.ndarray) -> None:
        start_nodes = self._origins[self.lanes]
        sources = start_nodes + self.starts
        targets = start_nodes + self.ends
        best_scores = np.full(self._origins[-1], -np.inf)
        best_scores[self._origins[:-1]] = 0.0
        self._last = np.full(len(best_scores), self._vocabulary.unknown)
        self.totals = np.empty(len(ids))
        for step_bounds in pairwise(find_run_boundaries(self.ends).tolist()):
            source, target, piece_ids = (
                column[slice(*step_bounds)] for column in (sources, targets, ids)
            )
            scores = best_scores[source] + self._vocabulary.weights(
                self._last[source], piece_ids
            )
            np.maximum.at(best_scores, target, scores)
            best_edges = np.flatnonzero(scores == best_scores[target])
            self._last[target[best_edges]] = piece_ids[best_edges]
            self.totals[slice(*step_bounds)] = scores

    def paths(self) -> pa.ListArray:
        """Return the piece ids on each string's best path, found by backtracking from its end."""
        on_path = np.zeros(len(self._last), bool)
        start_nodes = self._origins[:-1]
        nodes = self._origins[1:] - 1
        while len(active := np.flatnonzero(nodes > start_nodes)):
            start_nodes = start_nodes[active]
            nodes = nodes[active]
            on_path[nodes] = True
            nodes = nodes - self._vocabulary.lengths[self._last[nodes]]
        return make_list_array(
            offsets(on_path)[self._origins], self._last[on_path].astype(np.int32)
        )


class ViterbiDecoder:
    """Decodes and caches each word independently, since all paths converge at word starts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def best_paths(self, strings: pa.StringArray) -> pa.ListArray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = _split_words(strings)
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words.flatten()]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        new_paths = [
            Lattice(self._vocabulary, new_words[batch_slice].to_pylist()).paths()
            for batch_slice in slice_by_size(new_words, _MAX_BATCH_BYTES)
        ]
        self._known, self._paths = encoded.dictionary, pa.concat_arrays(
            [self._paths, *new_paths]
        )
        paths = self._paths.take(encoded.indices[num_cached:])
        return make_list_array(paths.offsets.take(words.offsets), paths.flatten())

    def _forget(self) -> None:
        self._known, self._paths = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def get_candidate_states(
    vocabulary: Vocabulary, text: str, boundary: int
) -> list[tuple[int, int]]:
    """Return the (lookback, length) of each piece covering `text[boundary]`.

    At either end of the text, the only state is (0, 0).
    """
    if boundary in (0, len(text)):
        return [(0, 0)]
    window_start = max(boundary - vocabulary.longest + 1, 0)
    code_points = np.frombuffer(
        text[window_start : boundary + vocabulary.longest].encode("utf-32-le"), "<i4"
    )
    starts, ids = vocabulary.matches(code_points, np.arange(len(code_points), 0, -1))
    pieces = zip(
        (boundary - window_start - starts).tolist(), vocabulary.lengths[ids].tolist()
    )
    return sorted(
        (lookback, length) for lookback, length in pieces if 0 <= lookback < length
    )


def compute_transfer_matrix(
    vocabulary: Vocabulary, text: str, start: int, end: int
) -> np.ndarray:
    """Compute the transfer matrix of the chunk `text[start:end]`, up to an additive constant.

    `text` must extend beyond the chunk by the maximum piece length, or to the document boundary.
    Words entirely inside the chunk are skipped because they add the same weight to every entry.
    """
    entry_states = get_candidate_states(vocabulary, text, start)
    exit_states = get_candidate_states(vocabulary, text, end)
    if inner_words := _WHOLE_WORDS_PATTERN.search(text, start + 1, end):
        text, end = text[: inner_words.start()] + text[inner_words.end() :], end - len(
            inner_words[0]
        )
    lookbacks, first_piece_lengths = map(np.array, zip(*entry_states))
    lattice = Lattice(
        vocabulary,
        [text[start - lookback :] for lookback in lookbacks],
        list(first_piece_lengths),
    )
    text_offsets = (start - lookbacks)[lattice.lanes]
    matrix = np.full((len(entry_states), len(exit_states)), -np.inf)
    for column, (lookback, length) in enumerate(exit_states):
        is_exit_piece = lattice.ends + text_offsets == end - lookback + length
        if length:
            is_exit_piece &= lattice.starts + text_offsets == end - lookback
        np.maximum.at(
            matrix[:, column],
            lattice.lanes[is_exit_piece],
            lattice.totals[is_exit_piece],
        )

    # Subtract the entry piece's weight, since the previous chunk has already counted it.
    is_entry_piece = (lattice.starts == 0) & (first_piece_lengths[lattice.lanes] > 0)
    matrix[lattice.lanes[is_entry_piece]] -= lattice.totals[is_entry_piece, None]
    return matrix


def decode_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state index at every chunk boundary, including both document ends.

    Adjacent matrices are multiplied in a tree reduction. While backtracking down the tree, the
    entry and exit states of each product determine the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right[None]).max(axis=1) for left, right in pairs]
    outer_states = decode_boundary_states(products + matrices[2 * len(pairs) :])
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _split_words(strings: pa.StringArray) -> pa.ListArray:
    """Split each string before every word marker that follows a non-marker character."""
    string_offsets = offsets(pc.binary_length(strings).to_numpy())
    buffer = pc.binary_join(make_list_array([0, len(strings)], strings), "")[
        0
    ].as_buffer()
    raw_bytes = np.frombuffer(buffer, np.uint8)
    lead_byte, *tail_bytes = WORD_MARKER.encode()
    marker_offsets = np.flatnonzero(raw_bytes == lead_byte)
    marker_offsets = marker_offsets[
        (raw_bytes[marker_offsets + 1] == tail_bytes[0])
        & (raw_bytes[marker_offsets + 2] == tail_bytes[1])
    ]
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[string_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    )
    return make_list_array(np.searchsorted(word_offsets, string_offsets), words)
