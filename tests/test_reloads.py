"""Tests for full reloads with strict validation, using synthetic sources."""

from __future__ import annotations

import pytest

from gridmart.plans.checked_publish import publish_checked
from gridmart.plans.full_load import LoadValidationError, load_star
from gridmart.sources.feed import snapshot
from gridmart.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, make_feed, race, result, make_source
from tests.plans import written_plans

DUPLICATE_ENTRIES = [
    make_event(qualify_id=n, constructor_id=3, quali_position=1) for n in (5, 6)
]


def test_strict_load_with_duplicate_grain_preserves_existing_star_schema(spark, store):
    tables = {
        "races": [race(1, race_name="Lakeside")],
        "lap_times": [make_event(lap=1, time_ms=9)] * 2,
    }
    with written_plans() as plans:
        source = snapshot(make_feed(spark, **tables), keep_lap_copies=True)
        counts_df = load_star(source, store, strict=True)
    assert ("fact_lap_time", 1, 1, "OK") in collect_sorted_rows(counts_df)
    assert sum("collect_set" in plan for plan in plans) == 1

    with pytest.raises(LoadValidationError, match="fact_qualifying .*unique"):
        load_star(
            make_source(spark, qualifying=DUPLICATE_ENTRIES, **tables),
            store,
            strict=True,
        )
    assert TableStore(spark, store.root)["fact_qualifying"].isEmpty()


def test_invalid_rows_are_quarantined_and_fail_strict_run(spark, store, tmp_path):
    quarantine = TableStore(spark, str(tmp_path / "quarantine"))
    invalid_rows = [
        make_event(qualify_id=1, constructor_id=404),
        make_event(qualify_id=2, constructor_id=3),
    ]
    qualifying = [*invalid_rows, *DUPLICATE_ENTRIES]
    report_df = publish_checked(
        make_source(spark, qualifying=qualifying), store, quarantine
    )
    assert (1, "fact_qualifying", 1, 1, 1, 1) in collect_sorted_rows(report_df)

    source_without_drivers = make_source(spark, drivers=[], qualifying=invalid_rows[1:])
    with pytest.raises(LoadValidationError, match="fact_qualifying"):
        publish_checked(source_without_drivers, store, quarantine, strict=True)
    assert collect_sorted_rows(store["fact_qualifying"], "qualify_id") == [(5,)]
    assert store["dim_driver"].count() == 2
    assert collect_sorted_rows(
        quarantine["fact_qualifying"], "run_no", "qualify_id", "fault"
    ) == [
        (1, 1, "bad_key"),
        (1, 2, "null_value"),
        (1, 6, "repeated"),
        (2, 2, "bad_key"),
    ]
