"""Tests for the incremental load, using synthetic sources."""

from __future__ import annotations

from collections import ChainMap
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmart.files import FileSystem
from gridmart.plans.audit import AUDIT_TABLE, audited, was_interrupted
from gridmart.plans.history_load import DIMENSIONS, FACT_TABLES, HistoryLoad
from gridmart.plans.progress_load import update_race_progress
from gridmart.quality.warehouse import find_key_errors
from gridmart.reports.history import load_log, version_history
from gridmart.session import overriding
from gridmart.sources.store import TableStore
from gridmart.warehouse.history import build_initial_load
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    LARGE_TABLE_CONF,
    ONE_RACE,
    make_event,
    race,
    result,
    make_source,
)
from tests.plans import written_plans

JUNE = datetime(2020, 6, 1)
JULY = datetime(2020, 7, 1)


def test_rerun_completes_failed_load_without_data_loss_or_duplicates(spark, store):
    source = make_source(
        spark,
        results=[result(1, finish_position=1), result(2, race_id=404)],
        sprint_results=[result(1)],
        qualifying=[make_event(qualify_id=1)],
        lap_times=[
            make_event(lap=1),
            make_event(lap=1),
            make_event(lap=2),
            make_event(lap=1, driver_id=404),
        ],
        pit_stops=[make_event(stop_no=1)],
        standings=[
            make_event(standing_id=1),
            {"standing_id": 2, "race_id": 1, "constructor_id": 3},
        ],
    )
    unreadable_df = source["lap_times"].withColumn(
        "time_ms", F.expr("INT(raise_error('bad disk'))")
    )
    with pytest.raises(PySparkException, match="bad disk"):
        HistoryLoad(store).run(ChainMap({"lap_times": unreadable_df}, source), JUNE)
    assert [table for table in FACT_TABLES if table in store] == list(FACT_TABLES[:2])

    restarted_load = HistoryLoad(TableStore(spark, store.root))
    restarted_load.run(source, JUNE)
    batches_by_table = {
        table: store.batches(table) for table in store if table != AUDIT_TABLE
    }
    assert {row.rows_added for row in restarted_load.run(source, JULY).collect()} == {0}
    assert {
        table: store.batches(table) for table in batches_by_table
    } == batches_by_table

    audit_log = load_log(store).collect()
    assert [row[:9] for row in audit_log] == [
        (1, "Failed", None, 3, 1, 0, 0, 0, 0),
        (2, "Succeeded", 7, 0, 0, 3, 1, 2, 1),
        (3, "Succeeded", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        "bad disk" in audit_log[0].error_message and audit_log[1].error_message is None
    )
    assert all(row.started_at <= row.ended_at for row in audit_log)
    assert find_key_errors(store, DIMENSIONS, FACT_TABLES).isEmpty()


def test_existing_and_late_arriving_results_use_version_valid_on_race_date(
    spark, store
):
    load = HistoryLoad(store, ["dim_race", "dim_driver", "fact_race_result"])
    races = [race(1), race(2, race_date=JULY.date())]
    load.run(make_source(spark, races=races, results=[result(1)]), JUNE)

    updated_drivers = [
        {
            **ONE_RACE["drivers"][0],
            "driver_ref": "ash",
            "code": "NEW",
            "forename": "Dr Ada",
        }
    ]
    results = [result(1), result(2), result(3, race_id=2)]
    load.run(
        make_source(spark, races=races, drivers=updated_drivers, results=results), JULY
    )

    columns = ("version_no", "full_name", "code", "expiration_date", "race_entries")
    assert collect_sorted_rows(version_history(store, ["ash"]), *columns) == [
        (1, "Dr Ada Ash", "AAA", date(2020, 6, 30), 2),
        (2, "Dr Ada Ash", "NEW", date(9999, 12, 31), 1),
    ]


def test_future_race_lap_is_reinserted_under_new_driver_version(spark, store):
    load = HistoryLoad(store, ["dim_race", "dim_driver", "fact_lap_time"])
    tables = {
        "races": [race(1), race(2, round_no=2, race_date=date(2020, 8, 1))],
        "lap_times": [make_event(lap=1), make_event(lap=1, race_id=2)],
    }
    load.apply(make_source(spark, **tables), JUNE, audit_key=1)
    load.apply(
        make_source(spark, drivers=[{"driver_id": 1, "code": "NEW"}], **tables), JULY, 2
    )
    stored_rows = collect_sorted_rows(
        store["fact_lap_time"], "audit_key", "race_id", "driver_key"
    )
    assert stored_rows == [(1, 1, 1), (1, 2, 1), (2, 2, 3)]


def test_load_reads_only_affected_race_range_partitions(spark, store):
    load = HistoryLoad(
        store, ["dim_race", "dim_driver", "fact_lap_time"], races_per_range=2
    )
    races = [*map(race, range(1, 7))]
    laps = [make_event(race_id=n, lap=1) for n in range(1, 7)]
    load.apply(make_source(spark, races=races, lap_times=laps), JUNE, audit_key=1)

    files = store["fact_lap_time"].inputFiles()
    unaffected_files = [uri for uri in files if "race_range=1/" not in uri]
    assert len(unaffected_files) == 3
    for uri in unaffected_files:
        Path(urlparse(uri).path).write_text("made unreadable for the test")
    load.apply(
        make_source(
            spark, races=races, lap_times=[*laps, make_event(race_id=2, lap=70)]
        ),
        JULY,
        2,
    )

    stored_rows = collect_sorted_rows(
        store["fact_lap_time"].filter("race_range = 1"), "race_id", "lap", "audit_key"
    )
    assert stored_rows == [(2, 1, 1), (2, 70, 2), (3, 1, 1)]


def test_status_text_change_preserves_key_and_updates_group(spark, store):
    load = HistoryLoad(store, ["dim_status"])
    load.apply(make_source(spark), JUNE, audit_key=1)
    status_texts = {0: "+1 Lap", 1: "Finished", 2: "Collision"}
    statuses = [
        {"status_id": status_id, "status_text": text}
        for status_id, text in status_texts.items()
    ]
    load.apply(make_source(spark, statuses=statuses), JULY, audit_key=2)
    columns = ("status_key", "status_id", "status_group", "updated_at")
    assert collect_sorted_rows(store["dim_status"], *columns) == [
        (-1, None, "Unknown", None),
        (1, 1, "Finished", JUNE),
        (2, 2, "Accident / Collision", JULY),
        (3, 0, "Finished (lapped)", JULY),
    ]


def test_repair_links_late_arriving_members_and_removes_duplicates(spark, store):
    facts = [
        "fact_race_result",
        "fact_qualifying",
        "fact_pit_stop",
        "fact_race_weekend",
    ]
    load = HistoryLoad(
        store, ["dim_race", "dim_circuit", "dim_driver", "dim_constructor", *facts]
    )
    tables = {
        "results": [
            result(1),
            result(2, driver_id=2, finish_position=1),
            result(3, driver_id=404),
        ],
        "pit_stops": [make_event(stop_no=1, driver_id=2)],
    }
    load.run(make_source(spark, drivers=ONE_RACE["drivers"][:1], **tables), JUNE)
    load.run(make_source(spark, **tables), JULY)
    assert collect_sorted_rows(store["fact_pit_stop"], "audit_key", "driver_key") == [
        (1, -1),
        (2, 2),
    ]

    load.repair(make_source(spark, **tables), JULY)
    assert collect_sorted_rows(store["fact_pit_stop"], "audit_key", "driver_key") == [
        (2, 2)
    ]
    results = collect_sorted_rows(
        store["fact_race_result"], "result_id", "driver_key", "audit_key"
    )
    assert results == [(1, 1, 1), (2, 2, 3), (3, -1, 3)]
    assert collect_sorted_rows(
        store["fact_race_weekend"], "winner_driver_key", "audit_key"
    ) == [(2, 3)]
    assert collect_sorted_rows(store["fact_race_weekend"], "stop_count") == [(1,)]
    assert load_log(store).collect()[-1][:3] == (3, "Succeeded", 3)


def test_anti_join_reads_bucketed_ids_without_shuffle(spark, store):
    tables = ["fact_race_result", "fact_qualifying"]

    def build_source(num_rows):
        results = [*map(result, range(num_rows))]
        qualifying = [make_event(qualify_id=n) for n in range(num_rows)]
        return make_source(
            spark, results=results, sprint_results=results[:5], qualifying=qualifying
        )

    HistoryLoad(store, tables, id_buckets=3).apply(build_source(30), JUNE, audit_key=1)
    next_load = HistoryLoad(TableStore(spark, store.root), tables, id_buckets=5)
    next_load.apply(build_source(40), JUNE, audit_key=2)
    with overriding(spark, LARGE_TABLE_CONF), written_plans() as plans:
        assert next_load.apply(build_source(47), JULY, audit_key=3) == dict.fromkeys(
            tables, 7
        )

    anti_join_plans = [plan for plan in plans if "LeftAnti" in plan]
    assert len(anti_join_plans) == 2
    for plan in anti_join_plans:
        stored_side = plan[plan.rindex("+- Sort") :]
        assert (
            "Exchange" not in stored_side
            and "SelectedBucketsCount: 3 out of 3" in stored_side
        )
    assert collect_sorted_rows(store["fact_qualifying"], "qualify_id") == [
        (n,) for n in range(47)
    ]
    assert store["fact_race_result"].count() == 52
    assert not spark.catalog.listTables("default", "gridmart_*")


@pytest.fixture
def late_driver(spark, store):
    """Return a load that ran with a race 2 driver missing, and a source that includes the driver."""
    facts = [
        "fact_race_result",
        "fact_qualifying",
        "fact_pit_stop",
        "fact_race_weekend",
    ]
    dimensions = ["dim_race", "dim_circuit", "dim_driver", "dim_constructor"]
    load = HistoryLoad(store, [*dimensions, *facts], races_per_range=2, id_buckets=2)
    entries = [(1, 1), (1, 404), (2, 1), (2, 2)]
    tables = {
        "races": [race(1), race(2)],
        "results": [
            result(n, race_id=r, driver_id=d) for n, (r, d) in enumerate(entries)
        ],
        "pit_stops": [
            make_event(stop_no=1, race_id=r, driver_id=d) for r, d in entries
        ],
    }
    load.run(make_source(spark, drivers=ONE_RACE["drivers"][:1], **tables), JUNE)
    return load, make_source(spark, **tables)


def list_fact_files(store):
    reader = TableStore(store.spark, store.root)
    return {
        uri
        for table in FACT_TABLES
        if table in reader
        for uri in reader[table].inputFiles()
    }


def test_repair_replaces_only_changed_partitions_and_is_idempotent(store, late_driver):
    load, source = late_driver
    files_before = list_fact_files(store)
    load.repair(source, JULY)
    files_after = list_fact_files(store)

    def get_pit_stop_partitions(files):
        return [uri.split("/")[-3:-1] for uri in files if "fact_pit_stop" in uri]

    assert get_pit_stop_partitions(files_before - files_after) == [
        ["race_range=1", "is_linked=0"]
    ]
    assert get_pit_stop_partitions(files_after - files_before) == [
        ["race_range=1", "is_linked=1"]
    ]
    assert not [uri for uri in files_before - files_after if "is_linked=1" in uri]
    pit_stops = collect_sorted_rows(
        store["fact_pit_stop"], "race_id", "driver_key", "audit_key"
    )
    assert pit_stops == [(1, -1, 1), (1, 1, 1), (2, 1, 1), (2, 2, 2)]

    load.repair(source, JULY)
    assert list_fact_files(store) == files_after
    assert load_log(store).collect()[-1][:3] == (3, "Succeeded", 0)


def test_repair_rolls_back_on_failure_and_recovers_after_crash(store, late_driver):
    load, source = late_driver
    files_before = list_fact_files(store)
    original_move = FileSystem.move
    move_counter = count()

    def fail_second_move(fs, src, dst):
        if next(move_counter) == 1:
            raise OSError("made up for the test")
        original_move(fs, src, dst)

    with patch.object(FileSystem, "move", fail_second_move), pytest.raises(OSError):
        load.repair(source, JULY)
    assert list_fact_files(store) == files_before

    # Fail every move to simulate a killed repair, which leaves both the old and new rows in place.
    with patch.object(FileSystem, "move", side_effect=OSError), pytest.raises(OSError):
        load.repair(source, JULY)
    assert store["fact_pit_stop"].count() == 5
    load.repair(source, JULY)
    for fact in ("fact_race_result", "fact_pit_stop"):
        assert collect_sorted_rows(store[fact], "race_key", "driver_key") == [
            (1, -1),
            (1, 1),
            (2, 1),
            (2, 2),
        ]


def test_orphans_are_not_attributed_to_race_with_unknown_member_id(spark):
    orphans = [result(1, race_id=404), result(2, race_id=None)]
    source = make_source(
        spark, races=[race(-1)], results=[*orphans, result(3, race_id=-1)]
    )
    weekends_df = build_initial_load(source, numbered=False)["fact_race_weekend"]
    assert collect_sorted_rows(weekends_df, "race_key", "entrants") == [(-1, 1)]


def test_race_weekend_fact_is_updated_when_results_arrive(spark, store):
    facts = [
        "fact_race_result",
        "fact_qualifying",
        "fact_pit_stop",
        "fact_race_weekend",
    ]
    load = HistoryLoad(store, ["dim_race", "dim_driver", "dim_status", *facts])
    races = [race(1), race(2, round_no=2)]
    load.apply(make_source(spark, races=races), JUNE, audit_key=1)
    results = [
        result(1, driver_id=2, finish_position=1, grid=1, time_ms=1000),
        result(2, finish_position=2, time_ms=1250),
        result(3, finish_position=1, status_id=404),
    ]
    sprints = [result(0, finish_position=1)]
    load.apply(
        make_source(spark, races=races, results=results, sprint_results=sprints),
        JULY,
        2,
    )

    columns = (
        "race_key",
        "winner_driver_key",
        "entrants",
        "dnfs",
        "margin_ms",
        "pole_converted",
    )
    assert collect_sorted_rows(store["fact_race_weekend"], *columns, "audit_key") == [
        (1, 2, 3, 1, 250, 1, 2),
        (2, -1, None, None, None, None, 1),
    ]

    races[1]["fp1_date"] = date(2020, 5, 1)
    load.apply(make_source(spark, races=races), JULY, audit_key=3)
    weekend_rows = collect_sorted_rows(
        store["fact_race_weekend"], "race_key", "days_fp1_to_race", "audit_key"
    )
    assert weekend_rows == [(1, None, 2), (2, 2, 3)]


def test_update_race_progress_returns_affected_row_count(spark, store):
    initial_source = make_source(spark, races=[race(1), race(2)])
    updated_source = make_source(
        spark, races=[race(1), race(2), race(3)], results=[result(1)]
    )
    loads = enumerate([initial_source, updated_source, updated_source], start=1)
    assert [
        update_race_progress(source, store, audit_key) for audit_key, source in loads
    ] == [2, 2, 0]


def test_running_load_is_recorded_in_audit_table(store):
    with audited(store, "trial", JUNE):
        audit_rows = collect_sorted_rows(
            store[AUDIT_TABLE], "audit_key", "load_time", "batch_status", "ended_at"
        )
        assert was_interrupted(store, "trial") and not was_interrupted(store, "other")
    assert audit_rows == [(1, JUNE, "Running", None)] and not was_interrupted(
        store, "trial"
    )


def test_rejects_unknown_tables(store):
    with pytest.raises(ValueError, match="fact_weather"):
        HistoryLoad(store, ["fact_weather"])
