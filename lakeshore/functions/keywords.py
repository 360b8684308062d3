"""Decoding of the keyword lists embedded in the movie keyword feed.

Each value is a Python-literal list such as ``[{'id': 7, 'name': 'x'}]``.
Spark's JSON parser accepts single-quoted strings. Of the escapes Python
writes, ``\\xNN`` is rewritten to the JSON form ``\\u00NN`` (unless the
backslash is itself escaped), and an escaped quote (``\\'``, written when a
name holds both kinds of quote) is accepted by letting a backslash escape
any character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYWORD_ENTRY = T.ArrayType(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
)

_FIELD = T.StructType([T.StructField("v", KEYWORD_ENTRY)])

# A \xNN escape preceded by an even number of backslashes (so not escaped).
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"


def keyword_entries(c: str | Column = "keywords") -> Column:
    """array<struct<id bigint, name string>>; NULL when the list cannot be parsed."""
    text = F.col(c) if isinstance(c, str) else c
    as_json = F.regexp_replace(text, _HEX_ESCAPE, "$1\\\\u00$2")
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"}
    # As a field's value, a list followed by other text, or a bare entry, is an error rather than a list.
    return F.from_json(F.concat(F.lit('{"v": '), as_json, F.lit("}")), _FIELD, options)["v"]
