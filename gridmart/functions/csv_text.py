"""Strict RFC 4180 parsing of individual CSV records.

Spark's CSV reader silently repairs stray and unclosed quotes. Loads must quarantine such lines
instead, so records are validated and split with regular expressions. Possessive quantifiers keep
matching time linear and stack depth constant regardless of line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT = '[^",]*+'
_FIELD = f'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_TEXT_AFTER_COMMA = f',"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})'


def is_valid_record(line: Column, field_count: int | None = None) -> Column:
    """Check that the line is quoted correctly and has ``field_count`` fields, if specified."""
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def parse_record_fields(line: Column) -> Column:
    """Split a line that passes ``is_valid_record`` into unquoted, otherwise unchanged fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_TEXT_AFTER_COMMA), 1
    )
    unescaped_fields = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('""'), unescaped_fields).otherwise(fields)


def count_separators(line: Column) -> Column:
    """Count the field delimiters in a line. Return null if its quoting is malformed."""
    outside_quotes = F.regexp_replace(line, '"[^"]*+"', "")
    return F.when(is_valid_record(line), _count_occurrences(outside_quotes, ","))


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the line toggles the in-quotes state."""
    return _count_occurrences(line, '"') % 2 == 1


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
