"""Column expressions. All malformed text in here is made up for the tests."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridmart.functions.casting import parse_value
from gridmart.functions.csv_text import is_valid_record, parse_record_fields
from gridmart.functions.dates import (
    age_in_years,
    date_key,
    date_parts,
    decade,
    timestamp_literal,
)
from gridmart.functions.durations import duration_ms, ms_to_seconds
from gridmart.functions.labels import full_name, map_literal_lookup, standardize
from gridmart.functions.numbers import flag, percentage, rounded_ratio, truncated_mean
from gridmart.tables import create_small_df
from gridmart.warehouse import status_groups as groups

VALUE = "value"


def evaluate_expression(spark, expression, values, sql_type="string"):
    """Evaluate ``expression`` for each value and return a dict of input to result."""
    df = create_small_df(spark, [(value,) for value in values], f"{VALUE} {sql_type}")
    return dict(df.select(VALUE, expression).collect())


def test_durations_round_half_up_and_reject_invalid_formats(spark):
    expected = {
        "1:27.452": 87452,
        "58.123": 58123,
        " 1:27.4 ": 87400,
        "1:27.4525": 87453,
        "1:27.45249999999999999999999999999999999999999999": 87452,
        "0:59.9995": 60000,
        "2:75": 195000,
        "35791:23.647": 2**31 - 1,
        "35791:23.648": None,
        "9" * 60: None,
        **dict.fromkeys(
            [None, "", "abc", "-1.5", "1,5", "1:02:03.4", "1:", ":5", "1.", "5\n"]
        ),
    }
    assert evaluate_expression(spark, duration_ms(VALUE), expected) == expected


def test_seconds_round_half_up(spark):
    expected = {22345: Decimal("22.35"), 22344: Decimal("22.34"), None: None}
    assert (
        evaluate_expression(spark, ms_to_seconds(VALUE, 2), expected, "int") == expected
    )


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {" 7 ": 7, "+7": 7, "-007": -7},
            ["1.5", "7th", "1e3", "2147483648", "\t7"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            "decimal(6,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "3": Decimal(3)},
            [".5", "5.", "1e2", "9999.995", "NaN"],
        ),
        (
            "date",
            {" 2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-2-3", "2021", "2021-02-03 10:00", "0000-01-01"],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, sql_type, good, bad):
    expected = {**good, **dict.fromkeys([*bad, "", "\\N", None])}
    assert (
        evaluate_expression(spark, parse_value(VALUE, sql_type), expected) == expected
    )


def test_parse_value_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_value(VALUE, "binary")


def expected_fields(line):
    """Parse a CSV line character by character; return its fields, or None if quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    line_col = F.col(VALUE)
    fields = evaluate_expression(
        spark, F.when(is_valid_record(line_col), parse_record_fields(line_col)), lines
    )
    assert fields == {text: expected_fields(text) for text in lines}
    has_three_fields = evaluate_expression(spark, is_valid_record(line_col, 3), lines)
    assert has_three_fields == {text: len(fields[text] or ()) == 3 for text in lines}


def test_parses_very_long_lines(spark):
    lines = ["a," * 200_000, '"' + '""' * 200_000 + '"']
    line_col = F.col(VALUE)
    field_counts = evaluate_expression(
        spark,
        F.array_size(F.when(is_valid_record(line_col), parse_record_fields(line_col))),
        lines,
    )
    assert list(field_counts.values()) == [200_001, 1]


def test_calendar_attributes(spark):
    saturday_df = create_small_df(spark, [(date(2024, 3, 2),)], "day_in date")
    calendar_df = saturday_df.withColumns(
        {"key": date_key("day_in"), **date_parts("day_in")}
    )
    assert calendar_df.first()[1:] == (
        20240302,
        2,
        3,
        "March",
        1,
        2024,
        "2020s",
        6,
        "Saturday",
        1,
    )


def test_decades_round_down(spark):
    expected = {1950: "1950s", 1989: "1980s", -5: "-10s", None: None}
    assert evaluate_expression(spark, decade(VALUE), expected, "int") == expected


def test_age_has_one_decimal_and_is_null_on_overflow(spark):
    expected = {date(2000, 1, 1): Decimal("20.5"), date(900, 1, 1): None, None: None}
    assert (
        evaluate_expression(
            spark, age_in_years(VALUE, "DATE '2020-07-01'"), expected, "date"
        )
        == expected
    )


def test_timestamp_literal_preserves_wall_clock_time(spark):
    timestamp = datetime(2021, 3, 28, 2, 30, 0, 15)
    assert spark.range(1).select(timestamp_literal(timestamp)).first()[0] == timestamp


def test_flags_treat_null_as_false(spark):
    expected = {1: 1, 2: 0, None: 0}
    assert evaluate_expression(spark, flag(f"{VALUE} = 1"), expected, "int") == expected
    assert (
        evaluate_expression(spark, flag(F.col(VALUE) == 1), expected, "int") == expected
    )


def test_ratios_round_half_up_and_are_null_on_zero_division_or_overflow(spark):
    result_df = spark.range(1).select(
        percentage(F.lit(29), F.lit(2000)),
        percentage(F.lit(1), F.lit(0)),
        percentage(F.lit(2**31 - 1), F.lit(1)),
        rounded_ratio(F.lit(Decimal("49999.999")), F.lit(10**8), "decimal(7,3)"),
        truncated_mean(F.lit(40001), F.lit(2)),
        truncated_mean(F.lit(0), F.lit(0)),
    )
    assert tuple(result_df.first()) == (
        Decimal("1.5"),
        None,
        None,
        Decimal(0),
        20000,
        None,
    )


def test_lookups_match_exactly(spark):
    mapping = {"it's": 'a "b"'}
    values = ["it's", "IT'S", None]
    lookup_results = evaluate_expression(
        spark, map_literal_lookup(F.col(VALUE), mapping, "?"), values
    )
    assert lookup_results == {**mapping, "IT'S": "?", None: "?"}
    standardized = evaluate_expression(
        spark, standardize(F.col(VALUE), mapping), values
    )
    assert standardized == {**mapping, "IT'S": "IT'S", None: None}


def test_full_name_requires_first_and_last_name(spark):
    expected = {"Ada": "Ada Ash", None: None}
    assert (
        evaluate_expression(spark, full_name(VALUE, F.lit("Ash")), expected) == expected
    )


def test_status_grouping_differs_by_warehouse(spark):
    expected = {
        "Finished": (groups.FINISHED, groups.FINISHED, groups.FINISHED),
        "FINISHED": (groups.FINISHED, groups.OTHER, groups.FINISHED),
        "+2 Laps": (groups.LAPPED, groups.LAPPED, groups.LAPPED),
        "+3Laps": (groups.LAPPED, groups.OTHER, groups.MECHANICAL),
        "Excluded": (groups.NOT_FINISHED, groups.DISQUALIFIED, groups.DISQUALIFIED),
        "107% Rule": (groups.NOT_FINISHED, groups.NON_STARTER, groups.NON_STARTER),
        "Slight misfire": (groups.NOT_FINISHED, groups.ACCIDENT, groups.ACCIDENT),
        "Small engine fire": (
            groups.NOT_FINISHED,
            groups.MECHANICAL,
            groups.MECHANICAL,
        ),
        "Fatal error": (groups.NOT_FINISHED, groups.HEALTH, groups.MECHANICAL),
        "Safety": (groups.NOT_FINISHED, groups.OTHER, groups.OTHER),
        "Safety belt torn": (groups.NOT_FINISHED, groups.MECHANICAL, groups.MECHANICAL),
        None: (groups.NOT_FINISHED, groups.OTHER, groups.MECHANICAL),
    }
    classifiers = (groups.coarse_group, groups.keyword_group, groups.presumed_group)
    actual = evaluate_expression(
        spark, F.struct(*[classify(F.col(VALUE)) for classify in classifiers]), expected
    )
    assert {status: tuple(labels) for status, labels in actual.items()} == expected
