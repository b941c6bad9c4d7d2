"""Loads that enforce the source's references. All rows and files are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from gridmart.plans.checked_history import HELD_ROWS_TABLE, load_history_checked
from gridmart.plans.checked_source import FAULTY_LINES_TABLE, load_source_checked
from gridmart.plans.full_load import LoadValidationError
from gridmart.plans.history_load import ALL_TABLES
from gridmart.sources.layouts import CSV_LINES, DELIVERED_FILES
from gridmart.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.made_up import ONE_RACE, make_event, race, result, make_source

JUNE = datetime(2020, 6, 1)
JULY = datetime(2020, 7, 1)

FILES = {
    "seasons": ["2020,x"],
    "drivers": ["1" + "," * 8],
    "races": ["1,2020" + "," * 16, "2,1999" + "," * 16],
    "lap_times": ["1,1,1,,,", "1,1,1,,,", "2,1,1,,,", "2,404,1,,,", "404,404,1,,,"],
}


def make_delivery(spark, **files):
    lines = [
        (f"{name}.csv", line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=2)
    ]
    return create_small_df(spark, lines, CSV_LINES.schema)


def test_source_defines_23_foreign_keys():
    assert sum(len(layout.foreign_keys) for layout in DELIVERED_FILES) == 23


def test_orphans_are_quarantined_with_dependents_or_fail_strict_load(spark, store):
    report = collect_sorted_rows(
        load_source_checked(make_delivery(spark, **FILES), store)
    )
    assert {(1, "lap_times.csv", 1, 2, 1, 1), (1, "races.csv", 0, 1, 0, 1)} < set(
        report
    )
    assert collect_sorted_rows(
        store[FAULTY_LINES_TABLE], "line_text", "reason", "broken_references"
    ) == [
        ("1,1,1,,,", "repeated_key", None),
        ("2,1,1,,,", "dependent", "race_id"),
        (FILES["races"][1], "orphan", "season"),
        ("2,404,1,,,", "orphan", "race_id, driver_id"),
        ("404,404,1,,,", "orphan", "race_id, driver_id"),
    ]
    assert all(
        store[layout.name].dtypes == list(layout.types.items())
        for layout in DELIVERED_FILES
    )

    batches_before = {
        layout.name: store.batches(layout.name) for layout in DELIVERED_FILES
    }
    expected_error = "seasons.csv has 1 null_key lines; races.season has 2 rows without a parent in seasons"
    with pytest.raises(LoadValidationError, match=expected_error) as exc_info:
        load_source_checked(
            make_delivery(spark, seasons=["x,x"], races=FILES["races"]), store, True
        )
    assert (2, "races.csv", 0, 2, 0, 0) in collect_sorted_rows(exc_info.value.findings)
    assert {table: store.batches(table) for table in batches_before} == batches_before
    assert collect_sorted_rows(store["lap_times"], "race_id", "driver_id") == [(1, 1)]


def test_held_rows_load_with_resolved_keys_once_parents_arrive(spark, store):
    tables = {
        "races": [race(1), race(2, circuit_id=8)],
        "results": [result(1), result(2, race_id=2), result(3, constructor_id=1)],
        "sprint_results": [result(2, status_id=404)],
        "lap_times": [make_event(lap=1), *[make_event(lap=1, race_id=2)] * 2],
    }

    def get_counts_by_table(report_df):
        return {
            row[1]: row[2:] for row in collect_sorted_rows(report_df) if any(row[3:])
        }

    assert get_counts_by_table(
        load_history_checked(make_source(spark, **tables), store, JUNE)
    ) == {
        "dim_race": ("Succeeded", 1, 0, 1, 1),
        "fact_race_result": ("Succeeded", 3, 0, 1, 1),
        "fact_lap_time": ("Succeeded", 1, 0, 1, 1),
    }
    (held_lap,) = store[HELD_ROWS_TABLE].filter("source_table = 'lap_times'").collect()
    assert (held_lap.reason, held_lap.broken_references) == ("dependent", "race_id")
    assert json.loads(held_lap.source_row) == make_event(lap=1, race_id=2)

    updated_source = make_source(
        spark, circuits=[*ONE_RACE["circuits"], {"circuit_id": 8}], **tables
    )
    batches_before = {table: store.batches(table) for table in ALL_TABLES}
    with pytest.raises(LoadValidationError, match="results.constructor_id") as exc_info:
        load_history_checked(updated_source, store, JULY, strict=True)
    assert get_counts_by_table(exc_info.value.findings)["fact_race_result"] == (
        "Failed",
        2,
        0,
        0,
        1,
    )
    assert {table: store.batches(table) for table in ALL_TABLES} == batches_before
    assert (
        "sprint_results.status_id"
        in collect_sorted_rows(store["dim_audit"], "error_message")[1][0]
    )

    assert get_counts_by_table(load_history_checked(updated_source, store, JULY)) == {
        "dim_race": ("Succeeded", 0, 1, 1, 2),
        "fact_race_result": ("Succeeded", 2, 1, 1, 2),
        "fact_lap_time": ("Succeeded", 0, 1, 1, 2),
    }
    assert collect_sorted_rows(store["fact_lap_time"], "audit_key", "is_linked") == [
        (1, 1),
        (3, 1),
    ]
