"""Parsing of numbers exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_text(text: Column | str) -> Column:
    """Read money exported as text as a double.

    Surrounding white space is dropped. Empty text, anything that is not a plain
    decimal number (``N/A``, ``$79.99``, ``NaN``, ``Infinity``) and values that
    overflow to infinity become NULL. Negative numbers (charge-backs) stay.
    Runs as one JVM-side expression, so it stays inside whole-stage codegen.
    """
    raw = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    number = F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def is_unparseable(text: Column | str) -> Column:
    """True where the text is present but does not parse as a decimal number."""
    raw = F.col(text) if isinstance(text, str) else text
    return raw.isNotNull() & parse_decimal_text(raw).isNull()
