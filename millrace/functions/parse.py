"""Strict and lenient parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional sign and ASCII digits only, nothing around them.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# The marker delimited exports use for a missing value.
NULL_MARKER = "\\N"


def null_marker(field: Column) -> Column:
    """NULL where a field is the ``\\N`` marker, else the field unchanged."""
    return F.when(field == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(field)


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """Integer value of text that is only a sign and digits and fits the type, else NULL.

    ``try_cast`` alone would accept padding such as ``' 12 '``; the pattern
    guard rejects it. Values that overflow the type become NULL.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def strict_integer_or_fail(text: Column, message: Column, type_name: str = "int") -> Column:
    """Like :func:`strict_integer`, but a bad value aborts the job with ``message``."""
    return F.coalesce(strict_integer(text, type_name), F.raise_error(message).cast(type_name))
