"""Text splitting: words of review texts and business category lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return and form feed.
# Vertical tab and no-break space are deliberately not separators.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"

# White space trimmed around category entries.
CATEGORY_PADDING = "^[ \\t\\n\\r\\f\\u000B]+|[ \\t\\n\\r\\f\\u000B]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: str | Column) -> Column:
    """array<string> of the words of a text, in order, without empty pieces."""
    return F.filter(F.split(_col(c), WORD_SEPARATORS), lambda w: w != "")


def trim_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), CATEGORY_PADDING, "")


def trim_spaces(c: str | Column) -> Column:
    """Drops surrounding space characters only."""
    return F.trim(_col(c))


def _category_entries(c: str | Column) -> Column:
    raw = _col(c)
    entries = F.transform(F.split(raw, ","), trim_whitespace)
    return F.when(trim_whitespace(raw) != "", entries)


def first_category(c: str | Column = "categories") -> Column:
    """First comma-separated entry, trimmed; NULL for a NULL or empty list."""
    return F.get(_category_entries(c), 0)


def subcategories(c: str | Column = "categories") -> Column:
    """Entries after the first, joined with ', '; NULL when there are none."""
    entries = _category_entries(c)
    rest = F.slice(entries, 2, F.greatest(F.size(entries) - 1, F.lit(1)))
    return F.when(F.size(entries) > 1, F.array_join(rest, ", "))
