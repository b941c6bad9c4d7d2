"""Strict conversion of text to numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for each type. Spark's own casts also accept values such as 1e3 or 2021-7.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_PATTERNS_BY_TYPE = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_value(text_col: str, sql_type: str) -> Column:
    """Parse a number or date, ignoring space padding. Return null if malformed or out of range.

    Decimals round half away from zero to the scale of ``sql_type``.
    """
    base_type = sql_type.partition("(")[0]
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(f"cannot parse text as {sql_type}")
    is_well_formed = rf"{text_col} RLIKE r'\A *{_PATTERNS_BY_TYPE[base_type]} *\z'"
    return F.expr(f"try_cast(IF({is_well_formed}, {text_col}, NULL) AS {sql_type})")
