"""Tests for slowly changing dimensions, using synthetic members."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta

import pytest

from gridmart.operators.keys import Dimension
from gridmart.operators.scd import merge_scd1, merge_scd2, with_unknown_member
from gridmart.operators.versions import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    build_versions_from_edits,
)
from gridmart.session import materialize
from gridmart.tables import create_small_df
from tests.comparison import collect_sorted_rows

THING_DIMENSION = Dimension("thing")
JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 10, 8) for month in (1, 2, 3))
VERSION_COLUMNS = (
    "version_no",
    "thing_key",
    "name",
    "code",
    "effective_date",
    "expiration_date",
)


def make_dimension_rows(spark, *rows):
    return create_small_df(spark, rows, "thing_id bigint, name string, code string")


def versioned(spark, *loads):
    stored_df = None
    for load_time, *rows in loads:
        stored_df = materialize(
            merge_scd2(
                stored_df,
                make_dimension_rows(spark, *rows),
                THING_DIMENSION,
                ["code"],
                load_time,
            )
        )
    return stored_df


def test_scd1_preserves_keys_and_timestamps_only_changed_rows(spark):
    initial_df = make_dimension_rows(
        spark, (5, None, None), (6, None, None), (7, "gone", None)
    )
    stored_df = with_unknown_member(
        merge_scd1(None, initial_df, THING_DIMENSION, JANUARY), THING_DIMENSION.key
    )
    incoming_df = make_dimension_rows(
        spark, (5, None, None), (6, "named", None), (1, "new", None)
    )
    assert collect_sorted_rows(
        merge_scd1(stored_df, incoming_df, THING_DIMENSION, FEBRUARY).drop("code")
    ) == [
        (-1, None, "Unknown", None, None),
        (1, 5, None, JANUARY, JANUARY),
        (2, 6, "named", JANUARY, FEBRUARY),
        (3, 7, "gone", JANUARY, JANUARY),
        (4, 1, "new", FEBRUARY, FEBRUARY),
    ]


def test_surrogate_keys_start_at_one_after_unknown_member(spark):
    empty_df = merge_scd2(
        None, make_dimension_rows(spark), THING_DIMENSION, ["code"], JANUARY
    )
    stored_df = with_unknown_member(empty_df, THING_DIMENSION.key)
    merged_df = merge_scd2(
        stored_df,
        make_dimension_rows(spark, (9, "a", "A")),
        THING_DIMENSION,
        ["code"],
        FEBRUARY,
    )
    assert collect_sorted_rows(merged_df, "thing_key", "effective_date") == [
        (-1, None),
        (1, BEGINNING_OF_TIME),
    ]


def test_merge_returns_stored_table_when_extract_is_unchanged(spark):
    extract_df = make_dimension_rows(spark, (1, "a", None))
    stored_df = merge_scd1(None, extract_df, THING_DIMENSION, JANUARY)
    assert merge_scd1(stored_df, extract_df, THING_DIMENSION, MARCH) is stored_df
    stored_df = merge_scd2(None, extract_df, THING_DIMENSION, ["code"], JANUARY)
    assert (
        merge_scd2(stored_df, extract_df, THING_DIMENSION, ["code"], MARCH) is stored_df
    )


def test_type1_change_updates_all_versions_and_type2_revert_adds_version(spark):
    stored_df = versioned(
        spark,
        (JANUARY, (1, "Ada", "A")),
        (FEBRUARY, (1, "Dr Ada", "B")),
        (MARCH, (1, None, "A")),
    )
    assert collect_sorted_rows(
        stored_df, *VERSION_COLUMNS, "row_status", "inserted_at", "updated_at"
    ) == [
        (
            1,
            1,
            None,
            "A",
            BEGINNING_OF_TIME,
            date(2020, 2, 9),
            "Expired",
            JANUARY,
            MARCH,
        ),
        (
            2,
            2,
            None,
            "B",
            date(2020, 2, 10),
            date(2020, 3, 9),
            "Expired",
            FEBRUARY,
            MARCH,
        ),
        (3, 3, None, "A", date(2020, 3, 10), END_OF_TIME, "Current", MARCH, MARCH),
    ]


def test_same_day_changes_create_version_with_empty_validity_range(spark):
    loads = (JANUARY, (1, "a", "A")), (MARCH, (1, "a", None)), (MARCH, (1, "a", "C"))
    expected = (2, 2, "a", None, date(2020, 3, 10), date(2020, 3, 9))
    assert (
        collect_sorted_rows(versioned(spark, *loads), *VERSION_COLUMNS)[1] == expected
    )


def test_scd2_rejects_load_dated_before_stored_version(spark):
    loads = (JANUARY, (1, "a", "A")), (MARCH, (1, "a", "B")), (FEBRUARY, (1, "a", "C"))
    with pytest.raises(ValueError, match="overlap"):
        versioned(spark, *loads)


def expected_versions(edits):
    versions = []
    for thing_id, member_edits in itertools.groupby(
        sorted(set(edits), key=lambda e: e[:2]), lambda e: e[0]
    ):
        member_edits = list(member_edits)
        version_edits = [
            next(group)
            for _, group in itertools.groupby(member_edits, key=lambda edit: edit[3])
        ]
        start_dates = [
            BEGINNING_OF_TIME,
            *(edit[1].date() for edit in version_edits[1:]),
        ]
        end_dates = [
            *(start - timedelta(days=1) for start in start_dates[1:]),
            END_OF_TIME,
        ]
        for version_no, (edit, start, end) in enumerate(
            zip(version_edits, start_dates, end_dates), start=1
        ):
            status = "Current" if version_no == len(version_edits) else "Expired"
            versions.append(
                (thing_id, version_no, member_edits[-1][2], edit[3], start, end, status)
            )
    return versions


def test_versions_from_random_edit_log_match_reference_implementation(spark):
    rng = random.Random(2)
    edits = [
        (
            thing_id,
            JANUARY + timedelta(hours=hour),
            rng.choice("xy"),
            rng.choice(["A", "A", None]),
        )
        for thing_id in range(40)
        for hour in rng.sample(range(200), rng.choice([1, 2, 5, 60]))
    ]
    edits += rng.sample(edits, 100)
    rng.shuffle(edits)
    edits_df = create_small_df(
        spark, edits, "thing_id int, edited timestamp_ntz, name string, code string"
    )
    versions_df = build_versions_from_edits(edits_df, "thing_id", "edited", ["code"])
    columns = ("thing_id", "version_no", *VERSION_COLUMNS[2:], "row_status")
    assert collect_sorted_rows(versions_df, *columns) == expected_versions(edits)
