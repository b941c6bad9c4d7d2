"""Parse raw CSV deliveries into typed tables, deduplicated by key.

A delivery is a DataFrame of ``file_name``, ``line_no`` and ``line_text``, with one record per row
and the header on line 1. The raw text is kept so a load can report what it rejected and why.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.casting import parse_value
from gridmart.functions.csv_text import is_valid_record, parse_record_fields
from gridmart.functions.labels import map_literal_lookup
from gridmart.operators.cleanse import TextRules, clean_and_cast
from gridmart.operators.groups import aggregate_for_skew_join
from gridmart.sources import layouts
from gridmart.sources.layouts import Layout
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables

STAGED_LINES = "staged_lines"
REJECTED_LINES = "rejected_lines"

# Reasons for rejecting a line.
MALFORMED = "broken"
NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
REJECTION_REASONS = (MALFORMED, NULL_KEY, DUPLICATE_KEY)

_IS_DATA_LINE = "line_no <> 1"


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``fields`` string array, or null if its quoting is malformed."""
    line = F.col("line_text")
    fields = F.when(is_valid_record(line), parse_record_fields(line))
    return lines.filter(_IS_DATA_LINE).withColumn("fields", fields)


def stage_file(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse one file's data lines into string columns named by the layout.

    If the quoting or field count is invalid, ``is_readable`` is false and the fields are null.
    Also supports streaming DataFrames.
    """
    line = F.col("line_text")
    file_lines = lines.filter(F.col("file_name") == layout.file_name).filter(
        _IS_DATA_LINE
    )
    flagged_df = file_lines.withColumn(
        "is_readable", is_valid_record(line, len(layout.columns))
    )
    parsed_df = flagged_df.withColumn(
        "fields", F.when(F.col("is_readable"), parse_record_fields(line))
    )
    return parsed_df.selectExpr(
        "line_no", "line_text", "is_readable", *_field_select_exprs(layout)
    )


def read_file(
    lines: DataFrame, layout: Layout, rules: TextRules, count_bad_as: str | None = None
) -> DataFrame:
    """Return a file's well-formed lines as ``line_no`` and typed columns, without key checks."""
    valid_df = (
        stage_file(lines, layout).filter("is_readable").drop("line_text", "is_readable")
    )
    return clean_and_cast(valid_df, layout.types, rules, count_bad_as)


def stage_delivery(
    lines: DataFrame,
    file_layouts: Sequence[Layout],
    rules: TextRules,
    staging: TableStore,
    keep: Sequence[str] = (),
) -> Tables:
    """Stage the files in ``file_layouts`` and return their typed tables; other files are ignored.

    The delivery is read and parsed once, into ``staged_lines``. Lines that are malformed, have a
    null key field, or duplicate an earlier line's key go to ``rejected_lines`` with their text
    and rejection reason. Each typed table contains its file's remaining staged lines, with the
    delivery columns listed in ``keep`` passed through.
    """
    staging.replace(
        STAGED_LINES,
        _parse_lines_with_keys(lines, file_layouts),
        partition_by=["file_name"],
    )
    staged_df = staging[STAGED_LINES]
    staging.replace(
        REJECTED_LINES, _find_rejected_lines(staged_df, _key_columns(file_layouts))
    )
    rejected_df = staging[REJECTED_LINES]

    def build_typed_table(layout: Layout) -> DataFrame:
        in_file = F.col("file_name") == layout.file_name
        accepted_df = staged_df.filter(in_file).join(
            rejected_df.filter(in_file), "line_no", "left_anti"
        )
        fields_df = accepted_df.selectExpr(*_field_select_exprs(layout), *keep)
        return clean_and_cast(fields_df, layout.types, rules)

    return LazyTables(
        {layout.name: partial(build_typed_table, layout) for layout in file_layouts}
    )


def _field_select_exprs(layout: Layout) -> list[str]:
    return [
        f"get(fields, {index}) AS {column}"
        for index, column in enumerate(layout.columns)
    ]


def _key_columns(file_layouts: Sequence[Layout]) -> list[str]:
    return [
        f"key_{index}"
        for index in range(max(layout.key_length for layout in file_layouts))
    ]


def _typed_key_field(file_layouts: Sequence[Layout], index: int) -> Column:
    """Return the typed value of the key field at ``index``, or 0 for files with a shorter key."""
    files_by_type = defaultdict(list)
    for layout in file_layouts:
        if index < layout.key_length:
            files_by_type[layout.types[layout.key[index]]].append(layout.file_name)
    key_expr = F.lit(0)
    for sql_type, file_names in files_by_type.items():
        value = parse_value(f"get(fields, {index})", sql_type)
        key_expr = F.when(F.col("file_name").isin(file_names), value).otherwise(
            key_expr
        )
    return key_expr


def _parse_lines_with_keys(
    lines: DataFrame, file_layouts: Sequence[Layout]
) -> DataFrame:
    """Parse lines, adding typed keys and a rejection reason for malformed lines and null keys."""
    field_counts = {
        layout.file_name: str(len(layout.columns)) for layout in file_layouts
    }
    key_exprs = {
        name: _typed_key_field(file_layouts, index)
        for index, name in enumerate(_key_columns(file_layouts))
    }
    expected_field_count = map_literal_lookup(F.col("file_name"), field_counts).cast(
        "int"
    )
    is_well_formed = F.array_size("fields").eqNullSafe(expected_field_count)
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in key_exprs))
    parsed_df = split_lines(lines.filter(F.col("file_name").isin(*field_counts)))
    reason = F.when(~is_well_formed, MALFORMED).when(has_null_key, NULL_KEY)
    return parsed_df.withColumns(key_exprs).withColumn("reason", reason)


def _find_rejected_lines(staged_df: DataFrame, key_columns: list[str]) -> DataFrame:
    keys = ["file_name", *key_columns]
    valid_df = staged_df.filter("reason IS NULL")
    key_stats = aggregate_for_skew_join(
        valid_df, keys, first_line="min(line_no)", lines="count(*)"
    )
    duplicates_df = valid_df.join(key_stats.filter("lines > 1"), keys).filter(
        "line_no > first_line"
    )
    columns = layouts.CSV_LINES.columns
    invalid_df = staged_df.filter("reason IS NOT NULL").select(*columns, "reason")
    return invalid_df.unionByName(
        duplicates_df.select(*columns, F.lit(DUPLICATE_KEY).alias("reason"))
    )
