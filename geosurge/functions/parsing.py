"""Parsing of the comma-separated message text and of its numbers.

Everything here is a Column expression, so parsing runs inside the JVM in
whole-stage code generation rather than in a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite number in plain decimal notation (optional sign, digits with an
# optional fraction or a bare fraction, optional exponent), with any
# characters from U+0000 to U+0020 around it, as Java's String.trim drops.
TRIMMED_NUMBER = r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z"


def message_fields(value: Column) -> Column:
    """Split a message at every comma after dropping trailing commas.

    ``4,`` has one field, ``a,,b`` three; nothing is trimmed.
    """
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def field(fields: Column, i: int) -> Column:
    """The ``i``-th field (0-based) or NULL when the message is shorter."""
    return F.get(fields, i)


def point_parts(text: Column) -> Column:
    """``lat:lon`` split at colons after dropping trailing colons; parts
    after the second are ignored by the caller."""
    return F.split(F.rtrim(text, F.lit(":")), ":", -1)


def decimal_number(text: Column) -> Column:
    """The number in ``text`` as a double, NULL unless the trimmed text is in
    decimal notation.  Trimming and validation are one ``regexp_extract`` (no
    match gives an empty string, which casts to NULL), so the text is scanned
    once and referenced once.  Overflowing exponents still give infinity;
    ``finite`` removes them."""
    return F.regexp_extract(text, TRIMMED_NUMBER, 1).try_cast("double")


def finite(number: Column) -> Column:
    """``number`` unless it is infinite or NaN."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)
