"""Sorted hash arrays with small values, for memory-mapped lookups.

A table holds distinct 64-bit hashes in sorted order. Their leading bits are
kept once, in a directory of where each run of equal leading bits starts, and
the next three or four bytes for each hash. A hash that the table lacks is taken
for one of its own about once in a million lookups with three bytes, and once in
300 million with four. Values below 255 take a byte; rows with a
larger one are kept whole in a second, short list.
"""

from __future__ import annotations

import numpy as np

# Hashes that share an entry of the directory, on average.
RUN = 16
_LARGE = 255


def joined(arrays: list[np.ndarray]) -> bytes:
    """The arrays in one buffer, each after its length, at multiples of eight bytes."""
    blocks = []
    for array in arrays:
        data = array.tobytes()
        blocks += [len(data).to_bytes(8, "little"), data, bytes(-len(data) % 8)]
    return b"".join(blocks)


def split(data: np.ndarray) -> list[np.ndarray]:
    """The arrays of a buffer made by :func:`joined`, as bytes and without copying."""
    arrays, at = [], 0
    while at < len(data):
        size = int(data[at : at + 8].view("<u8")[0])
        arrays.append(data[at + 8 : at + 8 + size])
        at += 8 + size + -size % 8
    return arrays


def _parts(keys: np.ndarray, bits: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading ``bits`` of each hash, and the ``width`` bytes after them."""
    tails = keys >> np.uint64(64 - 8 * width - bits) & np.uint64(256**width - 1)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), tails.astype("<u4")


class HashTable:
    """Looks up rows of whole numbers by hash."""

    ARRAYS = 5

    @staticmethod
    def arrays(keys: np.ndarray, values: np.ndarray, width: int = 4) -> list[np.ndarray]:
        """The arrays of a table; ``keys`` ascend and ``values`` has a row for each. ``width`` is 3 or 4 bytes."""
        bits = max(1, (len(keys) // RUN).bit_length())
        heads, tails = _parts(keys, bits, width)
        large = (values >= _LARGE).any(axis=1)
        return [
            np.searchsorted(heads, np.arange(2**bits + 1)).astype("<u4"),
            # Four more bytes, as each tail is read as a four-byte number.
            np.append(tails.view(np.uint8).reshape(-1, 4)[:, :width], np.zeros(4, np.uint8)),
            np.where(large[:, None], _LARGE, values).astype(np.uint8),
            keys[large].astype("<u8"),
            values[large].astype("<u8"),
        ]

    def __init__(self, directory: np.ndarray, tails: np.ndarray, small: np.ndarray, keys: np.ndarray, large: np.ndarray):
        self.directory, self.keys = directory.view("<u4"), keys.view("<u8")
        count = int(self.directory[-1])
        self.width = (len(tails) - 4) // max(count, 1)
        self.tails = np.ndarray(count, "<u4", tails, strides=(self.width,))
        self.mask = np.uint32(256**self.width - 1)
        self.bits = (len(self.directory) - 1).bit_length() - 1
        self.small = small.reshape(len(self.tails), -1) if len(self.tails) else small.reshape(0, 1)
        self.large = large.view("<u8").reshape(len(self.keys), -1) if len(self.keys) else None

    def lookup(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of each hash, and whether the table has it; ascending hashes are found fastest."""
        if not len(self.tails):
            return np.zeros((len(wanted), 1), np.int64), np.zeros(len(wanted), bool)
        heads, tails = _parts(wanted, self.bits, self.width)
        low, end = self.directory[heads].astype(np.int64), self.directory[heads + 1].astype(np.int64)
        size = end - low
        # Halves the run of each hash until at most one candidate is left.
        for _ in range(int(size.max(initial=0)).bit_length()):
            half = size >> 1
            after = (size > 0) & (self.tails[np.minimum(low + half, len(self.tails) - 1)] & self.mask < tails)
            low += after * (half + 1)
            size = np.where(after, size - half - 1, half)
        at = np.minimum(low, len(self.tails) - 1)
        there = (low < end) & (self.tails[at] & self.mask == tails)
        values = self.small[at].astype(np.int64)
        if self.large is not None:
            large = np.flatnonzero(there & (values[:, 0] == _LARGE))
            place = np.minimum(np.searchsorted(self.keys, wanted[large]), len(self.keys) - 1)
            values[large] = self.large[place]
        return values, there

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The values of each hash; zeros where the table lacks it."""
        values, there = self.lookup(wanted)
        return values * there[:, None]
