"""Tokens of free text split at single U+0020 spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(value: Column) -> Column:
    """Array of tokens of ``value``.

    A non-empty value made only of spaces has no tokens.  Otherwise trailing
    spaces are removed and the text is split at every single space, keeping
    empty tokens: `` a  b `` gives ``["", "a", "", "b"]`` and the empty value
    gives ``[""]``.  Only U+0020 separates; tabs and other spaces stay inside
    tokens.  NULL gives NULL (no tokens when exploded).
    """
    trimmed = F.rtrim(value)
    only_spaces = (value != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
