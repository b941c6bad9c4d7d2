"""Type casting of staged strings, default values and unions of similar tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.casting import parse_value
from gridmart.functions.numbers import flag

NULL_MARKER = "\\N"


@dataclass(frozen=True)
class TextRules:
    """Cleaning rules for string columns. Numbers and dates are always trimmed and parsed strictly."""

    trim: bool
    null_tokens: tuple[str, ...]

    def convert(self, column: str, sql_type: str) -> Column:
        """Cast a staged string column to ``sql_type``; invalid values and null tokens become null."""
        if sql_type != "string":
            return parse_value(column, sql_type)
        value = F.trim(column) if self.trim else F.col(column)
        return F.when(~value.isin(*self.null_tokens), value)


TRIMMED = TextRules(trim=True, null_tokens=(NULL_MARKER,))
VERBATIM = TextRules(trim=False, null_tokens=(NULL_MARKER, ""))


def clean_and_cast(
    staged_df: DataFrame,
    column_types: Mapping[str, str],
    rules: TextRules = TRIMMED,
    count_bad_as: str | None = None,
) -> DataFrame:
    """Clean and cast the given string columns. Invalid values become null; no rows are dropped.

    If set, ``count_bad_as`` names an added column with the number of failed casts in each row,
    excluding values that were empty or null tokens.
    """
    column_exprs = {
        name: rules.convert(name, sql_type) for name, sql_type in column_types.items()
    }
    if count_bad_as:
        cast_failures = [
            flag(
                column_exprs[name].isNull() & ~F.trim(name).isin("", *rules.null_tokens)
            )
            for name, sql_type in column_types.items()
            if sql_type != "string"
        ]
        column_exprs[count_bad_as] = reduce(operator.add, cast_failures, F.lit(0))
    return staged_df.withColumns(column_exprs)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    dfs = list(tables)
    if len(dfs) < 2:
        return dfs[0]
    # Union as a balanced tree to keep the plan shallow; Spark reanalyzes it for every union.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def union_tagged(tables: Mapping[str | int, DataFrame], tag_column: str) -> DataFrame:
    """Like ``union_all``, with a leading ``tag_column`` that identifies each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in tables.items()
    )
