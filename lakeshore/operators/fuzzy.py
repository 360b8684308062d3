"""Finding texts that differ by a few edits without comparing all pairs.

A text is cut into ``EDITS + 1`` pieces. Whoever differs from it by at most
``EDITS`` edits still holds one of the pieces, at most that many places away.
So each text is filed under its pieces, and looked up by those parts of itself
that could be a piece of a text of similar length. Nothing similar is missed;
what is found has still to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDITS = 2
# Texts too short to leave a whole piece are all filed together.
_SHORT = 2 * EDITS


def _places() -> list[tuple[int, int, int]]:
    """(length difference, piece, shift) that a lookup has to try."""
    found = []
    for longer in range(-EDITS, EDITS + 1):
        for piece in range(EDITS + 1):
            before, after = piece, EDITS - piece  # edits left of the piece and right of it
            found += [(longer, piece, s) for s in range(max(-before, longer - after), min(before, longer + after) + 1)]
    return found


def _piece(length: Column, piece: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text of ``length`` characters."""
    start = F.floor(length * piece / (EDITS + 1)).cast("int")
    return start, F.floor(length * (piece + 1) / (EDITS + 1)).cast("int") - start


def _key(text: Column, length: Column, piece: int, shift: int) -> Column:
    start, size = _piece(length, piece)
    inside = (length > EDITS) & (start + shift >= 0) & (start + shift + size <= F.length(text))
    return F.when(inside, F.xxhash64(length, F.lit(piece), F.substring(text, start + shift + 1, size)))


def _filed(text: Column, keys: list[Column]) -> Column:
    short = F.when(F.length(text) <= _SHORT, F.lit(0).cast("long"))
    return F.array_distinct(F.filter(F.array(*keys, short), lambda k: k.isNotNull()))


def filing_keys(text: Column) -> Column:
    """Keys under which a text is found by others."""
    return _filed(text, [_key(text, F.length(text), piece, 0) for piece in range(EDITS + 1)])


def lookup_keys(text: Column) -> Column:
    """Keys to look up: they include a filing key of every text within ``EDITS`` edits."""
    return _filed(text, [_key(text, F.length(text) - longer, piece, shift) for longer, piece, shift in _places()])


def is_similar(a: Column, b: Column) -> Column:
    """Whether two texts differ by at most ``EDITS`` inserted, deleted or replaced characters."""
    return F.levenshtein(a, b, EDITS) >= 0
