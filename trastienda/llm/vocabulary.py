"""A SentencePiece vocabulary stored as tables for vectorized lookups."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from trastienda.llm.arrays import HashIndex

_CODE_BITS = 21


class Vocabulary:
    """The pieces of a unigram or BPE model, indexed by ID, and their lattice transition weights.

    In a unigram model, a path's weight is the sum of its piece scores. In a BPE model, scores rank
    the merges, and a path is the model's encoding if and only if every pair of adjacent pieces
    re-encodes to the same pair when concatenated (Berglund and van der Merwe, "Formalizing BPE
    tokenization", 2023). A BPE transition has weight 0 for such pairs and -inf otherwise.

    The `unknown` ID, the highest piece ID plus one, represents any out-of-vocabulary character.
    """

    def __init__(self, pieces: Mapping[int, tuple[str, float]], bpe: bool):
        self.bpe = bpe
        self.unknown = max(pieces) + 1
        piece_to_id = {piece: token_id for token_id, (piece, _) in pieces.items()}
        self.longest = max(map(len, piece_to_id))
        self.lengths = np.ones(self.unknown + 1, np.int64)
        self.lengths[list(piece_to_id.values())] = list(map(len, piece_to_id))
        scores = [score for _, score in pieces.values()]
        self._scores = np.full(self.unknown + 1, min(scores) - 10.0)
        self._scores[list(pieces)] = scores
        self._build_trie(self._trace_merges(piece_to_id) if bpe else piece_to_id)

    def matches(
        self, code_points: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and ID of every matching piece within `max_lengths[start]`."""
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        results = []
        for depth in range(self.longest):
            nodes = (
                self._branches.places(nodes << _CODE_BITS | code_points[starts + depth])
                + 1
            )
            ids = self._ending[nodes]
            if depth == 0:
                ids[ids < 0] = self.unknown
            matched = np.flatnonzero(ids >= 0)
            results.append([starts[matched], ids[matched]])
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > depth + 1))
            starts, nodes = starts[active], nodes[active]
        return tuple(np.hstack(results))

    def weights(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the element-wise transition weights from `prev_ids` to `ids`."""
        if not self.bpe:
            return self._scores[ids]
        inverse, unique_pairs = pd.factorize(prev_ids << 32 | ids)
        return np.where(
            self._stay_apart(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF),
            0.0,
            -np.inf,
        )[inverse]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by rank and check that no merge crosses the piece boundary."""
        is_valid_pair = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = self._trace[left]
        right = self._trace[right]
        while len(pair_indices):
            merge_indices = self._merges.places(
                self._last[left] << 32 | self._first[right]
            )
            cross_score = self._rank[merge_indices]
            left_score = self._next[left]
            right_score = self._next[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid_pair[pair_indices[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            advance_left = (left_score >= right_score)[active]
            pair_indices = pair_indices[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_valid_pair

    def _trace_merges(self, piece_to_id: dict[str, int]) -> dict[str, int]:
        """Record each piece's BPE merge sequence and return the pieces reachable by merging.

        `_trace` maps a piece ID to the index of its first step. For each step, `_first` and `_last`
        hold the current first and last symbols, and `_next` holds the score of the next merge.
        """
        scores = {
            piece: float(self._scores[token_id])
            for piece, token_id in piece_to_id.items()
        }
        symbol_to_id = dict(piece_to_id)
        for character in sorted(set("".join(piece_to_id)) - set(piece_to_id)):
            symbol_to_id[character] = self.unknown + 1 + len(symbol_to_id)
        steps = [(self.unknown, self.unknown, -np.inf)]
        reachable = {}
        self._trace = np.zeros(self.unknown + 1, np.int64)
        for piece, token_id in piece_to_id.items():
            self._trace[token_id] = len(steps)
            for symbols, score in _iter_bpe_merges(piece, scores):
                steps.append(
                    (symbol_to_id[symbols[0]], symbol_to_id[symbols[-1]], score)
                )
                if len(symbols) == 1:
                    reachable[piece] = token_id
        self._first, self._last, self._next = map(np.array, zip(*steps))

        merge_pairs = [
            (piece[:i], piece[i:])
            for piece in piece_to_id
            for i in range(1, len(piece))
        ]
        merge_pairs = [
            (a, b) for a, b in merge_pairs if a in symbol_to_id and b in symbol_to_id
        ]
        self._merges = HashIndex(
            [symbol_to_id[a] << 32 | symbol_to_id[b] for a, b in merge_pairs]
        )
        self._rank = np.array([*(scores[a + b] for a, b in merge_pairs), -np.inf])
        return reachable

    def _build_trie(self, piece_to_id: dict[str, int]) -> None:
        edges, terminal_ids = {}, [-1]
        for piece, token_id in piece_to_id.items():
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node << _CODE_BITS | ord(character), len(terminal_ids)
                )
                if node == len(terminal_ids):
                    terminal_ids.append(-1)
            terminal_ids[node] = token_id
        self._branches, self._ending = HashIndex(list(edges)), np.array(terminal_ids)


def _iter_bpe_merges(
    piece: str, scores: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the current symbols and next merge score at each BPE step, breaking ties leftmost."""
    symbols = list(piece)
    while True:
        pair_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
        best_score = max(pair_scores, default=-np.inf)
        yield symbols, best_score
        if best_score == -np.inf:
            return
        i = pair_scores.index(best_score)
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
