"""Parsing of text attributes into typed values, as the changeset ingest needs.

Missing or malformed numbers become zero (the store's convention for
"unknown"); timestamps must be exact ``yyyy-MM-ddTHH:mm:ssZ`` UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, white space around it allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number with optional exponent, white space around it allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The one timestamp layout of changeset dumps.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def is_integer_text(c: Column) -> Column:
    """True when the text is an integer after trimming; NULL input gives NULL."""
    return c.rlike(INTEGER_TEXT)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number after trimming."""
    return c.rlike(DECIMAL_TEXT)


def int_or_zero(c: Column, dtype: str = "bigint") -> Column:
    """Integer value of the text, 0 when missing, malformed or out of range."""
    value = F.when(is_integer_text(c), F.trim(c).try_cast(dtype))
    return F.coalesce(value, F.lit(0).cast(dtype))


def double_or_zero(c: Column) -> Column:
    """Decimal value of the text, 0.0 when missing or malformed."""
    value = F.when(is_decimal_text(c), F.trim(c).try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def timestamp_is_valid(c: Column) -> Column:
    """True for an exact ``yyyy-MM-ddTHH:mm:ssZ`` text naming a real instant."""
    return c.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN)).isNotNull()


def parse_utc(c: Column) -> Column:
    """The UTC instant of a valid timestamp text; NULL when missing or invalid.

    Callers that must reject invalid text test ``timestamp_is_valid`` first
    (the ingest quarantines such elements rather than failing the job).
    """
    return F.when(timestamp_is_valid(c), F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN)))


def timestamp_is_bad(c: Column) -> Column:
    """True when the text is present but not a valid timestamp."""
    return c.isNotNull() & ~F.coalesce(timestamp_is_valid(c), F.lit(False))
