"""Compute MinHash LSH band keys for lines from their character shingles.

Uses one-permutation hashing: each shingle is hashed once and assigned to one signature bin, which
keeps its minimum hash. An empty bin copies the first non-empty bin in its own random probe order
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). The probability
that two signatures match in a bin then equals the Jaccard similarity of the lines.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from trastienda.llm.arrays import GOLDEN_RATIO_64, offsets, mix64

_EMPTY_BIN = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MinHashBanding:
    """LSH scheme with signatures of `bands` * `rows` bins over shingles of `shingle` code points."""

    shingle: int = 5
    bands: int = 24
    rows: int = 7

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with the given similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def similarities(
        self, lines: list[str], left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact Jaccard similarity for each pair of indices into `lines`."""
        shingle_sets, num_shingles = self._shingle_sets(lines)
        marked_by = np.full(num_shingles, -1)
        previous_left = -1
        similarities = []
        for left, right in zip(left_indices.tolist(), right_indices.tolist()):
            if left != previous_left:
                marked_by[shingle_sets[left]] = previous_left = left
            overlap = np.count_nonzero(marked_by[shingle_sets[right]] == left)
            similarities.append(
                overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            )
        return np.array(similarities)

    def keys(self, lines: list[str]) -> np.ndarray:
        """Return a (lines, bands) array of 64-bit keys. Each band is hashed with a different seed."""
        signatures = self._densify(self._least_hashes(lines)).reshape(
            -1, self.rows, self.bands
        )
        keys = np.tile(mix64(np.arange(self.bands, dtype=np.uint64)), (len(lines), 1))
        for row in range(self.rows):
            keys += signatures[:, row]
            keys *= GOLDEN_RATIO_64
        return mix64(keys).view(np.int64)

    def _codes(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated code points and line lengths. Short lines are padded to one shingle."""
        padded = [line.ljust(self.shingle, "\n") for line in lines]
        text = "".join(padded) + "\n" * (self.shingle - 1)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        return codes, np.fromiter(map(len, padded), np.int64, len(padded))

    def _shingle_sets(self, lines: list[str]) -> tuple[list[np.ndarray], int]:
        """Return each line's distinct shingles as collision-free ids, and the total number of ids."""
        codes, lengths = self._codes(lines)
        total_length = int(lengths.sum())
        base = int(codes.max()) + 1
        ids, id_bound = codes[:total_length], base
        for shift in range(1, self.shingle):
            if id_bound * base >= 2**64:
                ids = pd.factorize(ids)[0].astype(np.uint64)
                id_bound = total_length
            ids = ids * np.uint64(base) + codes[shift : shift + total_length]
            id_bound = id_bound * base
        ids, shingles = pd.factorize(ids)

        shingle_sets = []
        positions = np.arange(lengths.max())
        last_position = np.empty(len(shingles), np.int64)
        for start, end in pairwise(offsets(lengths).tolist()):
            line_ids = ids[start : end - self.shingle + 1]
            last_position[line_ids] = positions[: len(line_ids)]
            shingle_sets.append(
                line_ids[last_position[line_ids] == positions[: len(line_ids)]]
            )
        return shingle_sets, len(shingles)

    def _least_hashes(self, lines: list[str]) -> np.ndarray:
        num_bins = self.bands * self.rows
        max_shift = self.shingle - 1
        codes, lengths = self._codes(lines)
        hashes = codes[max_shift:].copy()
        for shift in range(max_shift):
            hashes *= GOLDEN_RATIO_64
            hashes += codes[shift : shift + len(hashes)]
        values = mix64(hashes).astype(np.uint32) >> np.uint32(1)
        cross_line_indices = offsets(lengths)[1:, None] - np.arange(1, self.shingle)
        values[cross_line_indices] = _EMPTY_BIN

        bin_indices = (
            (hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
        ).view(np.int64)
        bin_indices += np.repeat(np.arange(len(lines)) * num_bins, lengths)
        min_hashes = np.full(len(lines) * num_bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(min_hashes, bin_indices, values)
        return min_hashes

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        dense = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bins = empty_indices % len(self._steps)
        for probe_offsets in self._steps:
            if not len(empty_indices):
                break
            dense[empty_indices] = probed = min_hashes[
                empty_indices + probe_offsets[bins]
            ]
            still_empty = np.flatnonzero(probed == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return dense

    @cached_property
    def _steps(self) -> np.ndarray:
        """Densification probe offsets, indexed by attempt and bin. Each bin probes every bin once."""
        num_bins = self.bands * self.rows
        sort_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)
