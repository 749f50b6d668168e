"""Small NumPy and Arrow steps that the operators' tasks share."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden ratio in 64 bits: an odd multiplier that spreads low bits upwards.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers in place, one to one."""
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all `columns` starts, and where the last ends."""
    opens = np.zeros(len(columns[0]) + 1, bool)
    opens[[0, -1]] = True
    for values in columns:
        opens[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(opens)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some pieces starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slice_by_size(values: pa.Array, size: int) -> Iterator[slice]:
    """Cut texts or lists into runs of at most `size` bytes or items, plus one whole value.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = offsets(measure(values).fill_null(0).to_numpy())[:-1]
    for first, end in pairwise(find_run_boundaries(starts // size).tolist()):
        yield slice(first, end)


class HashIndex:
    """Where 64-bit numbers stand in a fixed list of them: a sparse table with linear probing."""

    def __init__(self, keys: list[int]):
        self._keys = np.array([*keys, -1], np.int64)
        self._bits = len(keys).bit_length() + 3
        slots = [-1] * (2**self._bits + len(keys))
        for place, slot in enumerate(self._homes(self._keys[:-1]).tolist()):
            slots[slots.index(-1, slot)] = place
        self._slots = np.array(slots, np.int32)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or -1."""
        slots = self._homes(keys)
        places = self._slots[slots].astype(np.int64)
        rows = ((places >= 0) & (self._keys[places] != keys)).nonzero()[0]
        while len(rows):
            slots[rows] += 1
            places[rows] = found = self._slots[slots[rows]]
            rows = rows[(found >= 0) & (self._keys[found] != keys[rows])]
        return places

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
