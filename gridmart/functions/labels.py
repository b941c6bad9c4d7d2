"""Column expressions for mapping and classifying text with lookup tables and ordered rules."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_literal_lookup(
    value: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, falling back to ``default``.

    The mapping is embedded in the query plan as a literal, so no join is needed.
    """
    map_col = F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, string>")
    return F.coalesce(F.try_element_at(map_col, value), F.lit(default))


def standardize(value: Column, aliases: Mapping[str, str]) -> Column:
    """Replace known aliases with their canonical spelling, leaving other values unchanged."""
    return F.coalesce(map_literal_lookup(value, aliases), value)


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Concatenate the names with a space, returning null if either is null."""
    return F.concat(forename, F.lit(" "), surname)


@dataclass(frozen=True)
class LabelRule:
    """A rule that assigns ``label`` to text matching the regex ``pattern`` but not ``unless``."""

    label: str
    pattern: str
    unless: str | None = None

    def matches(self, text: Column) -> Column:
        is_match = text.rlike(self.pattern)
        return is_match if self.unless is None else is_match & ~text.rlike(self.unless)


def build_contains_pattern(*words: str) -> str:
    """Build a case-insensitive regex matching text that contains any of ``words``."""
    return f"(?i:{'|'.join(map(re.escape, words))})"


def build_equals_pattern(*texts: str) -> str:
    """Build a case-insensitive regex matching text that equals any of ``texts``."""
    return rf"\A{build_contains_pattern(*texts)}\z"


def classify(text: Column, rules: Sequence[LabelRule], default: str) -> Column:
    """Return the first matching rule's label, or ``default`` for unmatched or null text."""
    return F.coalesce(
        *[F.when(rule.matches(text), rule.label) for rule in rules], F.lit(default)
    )
