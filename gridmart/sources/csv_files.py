"""Splittable CSV reader that supports line breaks in quoted fields.

Spark's multiline reader processes each file in a single task, and an unclosed quote consumes the
rest of the file. This module reads files as lines and then reassembles the records:

1. Only a line with an odd number of quotes can start or end a multiline record, so the only
   candidates are the spans from one such line to the next. A prefix scan across the splits
   numbers them.
2. A span is valid if its lines are correctly quoted and their separators match the field count.
   This is a sum of per-line counts, so a stray quote never causes later lines to be collected.
3. A line can't both end one record and start another. Among consecutive valid spans, a sequential
   parser would select the first, the third and so on. A second prefix scan finds those.

Text is shuffled only for the selected multiline records. Every other line is its own record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.files import FileSystem
from gridmart.functions.csv_text import has_odd_quotes, count_separators
from gridmart.functions.labels import map_literal_lookup, standardize
from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import aggregate_for_skew_join
from gridmart.operators.scans import PrefixScan
from gridmart.operators.sequences import BLOCK, blocks_between, with_block
from gridmart.session import materialize
from gridmart.sources.layouts import CSV_LINES, DELIVERED_FILES, Layout


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    read_as: Mapping[str, str] | None = None,
    file_layouts: Sequence[Layout] = DELIVERED_FILES,
    crlf: bool = True,
) -> DataFrame:
    """Read a folder's UTF-8 ``*.csv`` files as a delivery, mapping file names with ``read_as``.

    A large file may be supplied as a folder of the same name with numbered parts, read in order.

    A multiline record becomes one row with the number of its first line. It must match the field
    count in ``file_layouts`` and never includes line 1. Lines are split on line feeds. With
    ``crlf``, a row's trailing carriage return is stripped; those inside quotes are always kept.
    """

    def strip_trailing_cr(text: Column) -> Column:
        return F.when(
            text.endswith("\r") & F.lit(crlf), _drop_last_char(text)
        ).otherwise(text)

    lines = _read_numbered_lines(spark, folder, read_as or {})
    spans = _select_record_spans(
        materialize(
            _find_candidate_spans(
                lines, file_layouts, strip_trailing_cr(F.col("line_text"))
            )
        )
    )
    records = _merge_multiline_records(lines.select(CSV_LINES.columns), spans)
    return records.withColumn("line_text", strip_trailing_cr(F.col("line_text")))


def _drop_last_char(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)


def _read_numbered_lines(
    spark: SparkSession, folder: str, read_as: Mapping[str, str]
) -> DataFrame:
    """Read lines with their line number, ``split``, and per-line and per-file odd-quote flags.

    The files are read once and materialized with each line's position. Line numbers are derived
    from that position and the cumulative split sizes, which avoids sorting the text.
    """

    def read_lines(path: str, file_name: Column, **options: str) -> DataFrame:
        return spark.read.text(path, lineSep="\n", **options).select(
            standardize(file_name, read_as).alias("file_name"),
            F.col("_metadata.file_name").alias("part"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
            has_odd_quotes(F.col("value")).alias("is_odd"),
        )

    line_dfs = [
        read_lines(folder, F.col("_metadata.file_name"), pathGlobFilter="*.csv")
    ]
    if FileSystem(spark, folder).glob("*.csv/*"):
        line_dfs.append(
            read_lines(
                f"{folder}/*.csv/*", F.expr("split_part(_metadata.file_path, '/', -2)")
            )
        )
    lines = materialize(
        union_all(line_dfs).withColumn("position", F.monotonically_increasing_id())
    )

    split_keys = ["file_name", "part", "split_start"]
    split_stats = aggregate_for_skew_join(
        lines, split_keys, size="count(*)", last="max(position)", odd="bool_or(is_odd)"
    )
    file_window = Window.partitionBy("file_name")
    running_count = F.sum("size").over(
        file_window.orderBy(F.length("part"), "part", "split_start")
    )
    split_offsets = split_stats.select(
        *split_keys,
        running_count.alias("split"),
        (running_count - F.col("last")).alias("shift"),
        F.bool_or("odd").over(file_window).alias("any_is_odd"),
    )
    return lines.join(materialize(split_offsets), split_keys).withColumn(
        "line_no", F.expr("position + shift")
    )


def _find_candidate_spans(
    lines: DataFrame, file_layouts: Sequence[Layout], closing_text: Column
) -> DataFrame:
    """Find the spans between successive odd-quote lines, flagging valid ones with ``is_sound``."""
    field_counts = {
        layout.file_name: str(len(layout.columns)) for layout in file_layouts
    }
    field_count = map_literal_lookup(F.col("file_name"), field_counts).cast("int")
    text = F.col("line_text")
    quote = F.lit('"')
    is_odd = F.col("is_odd")

    def build_contribution(span_id: Column, *text_parts: Column) -> Column:
        # Assign a badly quoted line more separators than a record allows, invalidating its span.
        separator_count = F.coalesce(
            count_separators(F.concat(*text_parts)), field_count
        )
        return F.struct(span_id.alias("stretch"), separator_count.alias("commas"))

    quoted_lines = lines.filter("any_is_odd AND line_no > 1").filter(
        text.contains(quote)
    )
    scanned_lines = PrefixScan("file_name", "split", "line_no").sum(
        quoted_lines, is_odd.cast("int"), "opened"
    )
    current_span = F.col("opened")
    boundary_contributions = F.array(
        build_contribution(current_span - 1, quote, closing_text),
        build_contribution(current_span, text, quote),
    )
    contributions = F.when(is_odd, boundary_contributions).otherwise(
        F.array(build_contribution(current_span, quote, text, quote))
    )
    is_valid = (F.count_if(is_odd) == 2) & (F.sum("commas") + 1 == field_count)
    return (
        scanned_lines.select(
            "file_name", "split", "line_no", is_odd, F.inline(contributions)
        )
        .groupBy("file_name", "stretch")
        .agg(
            F.min("split").alias("split"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            is_valid.eqNullSafe(True).alias("is_sound"),
        )
    )


def _select_record_spans(candidate_spans: DataFrame) -> DataFrame:
    """Select the valid spans whose first line does not end the previous record."""
    invalid_span_id = F.when(~F.col("is_sound"), F.col("stretch"))
    scanned_spans = PrefixScan("file_name", "split", "stretch").max(
        candidate_spans, invalid_span_id, "last_unsound"
    )
    selected_spans = scanned_spans.filter("(stretch - last_unsound) % 2 = 1")
    return selected_spans.selectExpr("file_name AS of_file", "first", "last")


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each span's lines into one row, using a range join binned by line-number block."""
    spans = materialize(
        spans.withColumn("of_block", F.explode(blocks_between("first", "last")))
    )
    binned_lines = with_block(lines, "line_no")
    in_same_block = F.expr(f"file_name = of_file AND {BLOCK} = of_block")
    in_span = in_same_block & F.expr("line_no BETWEEN first AND last")
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    records = (
        binned_lines.join(spans, in_span)
        .groupBy("file_name", "first")
        .agg(F.array_join(sorted_texts, "\n"))
        .toDF(*lines.columns)
    )
    return (
        binned_lines.join(spans, in_span, "left_anti")
        .drop(BLOCK)
        .union(materialize(records))
    )
