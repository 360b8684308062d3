"""Word hashing shared by the operators that work on batches of whole texts.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
They are identified by 64-bit hashes; arrays of hashes then take the place of
strings. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Distinct words whose hashes a worker remembers; then it starts afresh.
REMEMBERED = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text whose words are found at once, unless one text has more; and of words that are hashed one by one.
BLOCK_BYTES, LONG = 2_000_000, 64
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# By number of bytes, what keeps the first ones of eight.
_FIRST = np.array([256**n - 1 for n in range(9)], np.uint64)


class WordHashes(dict):
    """Maps a word (bytes) to its hash, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; empty for null."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-sensitive hash of two arrays of hashes."""
    x = (a ^ (a >> np.uint64(29))) * _MIX + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of many words at once; ``data`` has their bytes, and eight more at its end.

    They are other hashes than those of :class:`WordHashes`.
    """
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found, rest, at = sizes.astype(np.uint64), slice(None), 0
    while at < LONG:
        left = np.minimum(sizes[rest] - at, 8)
        found[rest] = mix(found[rest], eights[starts[rest] + at] & _FIRST[left])
        at += 8
        rest = np.flatnonzero(sizes > at)
        if not len(rest):
            return found
    for i in rest:
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return found


def words_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words by :func:`hashed`, and the number of words in each text; some texts at a time."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        cuts = offsets[first : last + 1]
        data = np.zeros(cuts[-1] - cuts[0] + 8, np.uint8)
        if len(data) > 8:
            np.take(_LOWER, np.frombuffer(buffer, np.uint8)[cuts[0] : cuts[-1]], out=data[:-8])
        cuts = cuts - cuts[0]
        inside = ~_SPACE[data[:-8]]
        # A word starts after white space or with its text, and ends before either.
        before, after = np.r_[False, inside], np.r_[inside, False]
        before[cuts], after[cuts] = False, False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield hashed(data, starts, ends - starts), np.diff(np.searchsorted(starts, cuts))
        first = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    Fewer words count as one run of all of them; no words give no run.
    """
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    run = hashes[: n - size + 1]
    for k in range(1, size):
        run = mix(run, hashes[k : n - size + 1 + k])
    return np.unique(run)
