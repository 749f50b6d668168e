"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014), with
longest common prefix (LCP) lengths derived from the blocks as in Egidi and Manzini ("Lightweight
BWT and LCP merging via the gap algorithm", 2017). Those algorithms compare one more symbol per
pass. This implementation uses prefix doubling, so 400 symbols take nine passes.

Byte b is encoded as symbol b + 1. Every string ends in a terminator, symbol 0, which compares
unequal to every other symbol, including other terminators.
"""

import numpy as np

from trastienda.llm.arrays import offsets


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard's concatenated, terminated strings."""
    terminator_positions = (
        offsets(np.array([len(string) + 1 for string in strings]))[1:] - 1
    )
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[terminator_positions] = 0
    codes = symbols + np.int64(len(strings))
    codes[terminator_positions] = np.arange(len(strings))
    suffix_array = _build_suffix_array(codes)
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of `bwts`, sorting by at least their first `depth` symbols.

    Rows are numbered consecutively across shards. Returns the row indices in merged order and the
    LCP length of each row with the next, capped at `depth`.
    """
    shard_offsets = offsets(np.array([len(symbols) for symbols in bwts]))
    num_rows = shard_offsets[-1]
    successors = np.concatenate(
        [
            np.argsort(symbols, kind="stable") + offset
            for symbols, offset in zip(bwts, shard_offsets)
        ]
    )
    first_symbols = np.concatenate(bwts)[successors]
    keys = np.where(first_symbols == 0, np.arange(num_rows) - num_rows, first_symbols)

    # After pass p, rows in a block share their first 2**p symbols, and `successors` maps each row
    # to the suffix 2**p symbols later. Keys are already sorted within each shard, so the stable
    # sort only merges one run per shard and never reorders rows within a shard.
    passes = []
    while True:
        interleave = np.argsort(keys, kind="stable")
        sorted_keys = keys[interleave]
        block_ids = np.zeros(num_rows, np.int32)
        block_ids[interleave[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
        )
        passes.append((block_ids, successors))
        if 2 ** (len(passes) - 1) >= depth or block_ids[interleave[-1]] == num_rows - 1:
            return interleave, np.minimum(_compute_lcp(interleave, passes), depth)
        keys = block_ids * num_rows + block_ids[successors]
        successors = successors[successors]


def find_repeat_starts(shards: list[list[bytes]], length: int) -> np.ndarray:
    """Flag each position in the terminated strings where a repeated `length`-byte substring starts."""
    bwts, suffix_arrays = zip(*map(transform, shards))
    interleave, lcp = merge(list(bwts), length)
    shard_offsets = offsets(np.array([len(sa) for sa in suffix_arrays]))
    positions = np.concatenate(
        [sa + offset for sa, offset in zip(suffix_arrays, shard_offsets)]
    )[interleave]
    matching_rows = np.flatnonzero(lcp == length)
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions[matching_rows]] = is_repeated[
        positions[matching_rows + 1]
    ] = True
    return is_repeated


def _compute_lcp(interleave: np.ndarray, passes: list[tuple]) -> np.ndarray:
    """Compute the LCP lengths of adjacent rows by binary lifting over the passes, last to first."""
    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    lcp = np.zeros(len(left), np.int32)
    for block_ids, successors in reversed(passes):
        same_block = block_ids[left] == block_ids[right]
        lcp += lcp + same_block
        matched = np.flatnonzero(same_block)
        left[matched], right[matched] = (
            successors[left[matched]],
            successors[right[matched]],
        )
    return lcp


def _build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last code must be unique."""
    num_suffixes = len(codes)
    bits_per_code = int(codes.max() + 1).bit_length()
    depth = 63 // bits_per_code
    padded = np.concatenate([codes, np.zeros(depth, np.int64)])
    keys = codes.copy()
    for offset in range(1, depth):
        keys <<= bits_per_code
        keys |= padded[offset : offset + num_suffixes]

    rank = np.empty(num_suffixes, np.int64)
    rows = suffixes = np.arange(num_suffixes)
    while len(rows):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * num_suffixes + rank[suffixes + depth]
        depth *= 2
    suffix_array = np.empty(num_suffixes, np.int64)
    suffix_array[rank] = np.arange(num_suffixes)
    return suffix_array
