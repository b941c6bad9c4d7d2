"""Tests for the streaming jobs, using synthetic late, duplicate and out-of-order records."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from gridmart.files import FileSystem
from gridmart.operators.cleanse import union_all
from gridmart.sources.layouts import LAP_TIMES
from gridmart.streaming.csv_ingest import CsvIngest
from gridmart.streaming.driver_history import DriverHistoryStream
from gridmart.streaming.lap_fact import LapFactStream
from gridmart.streaming.partitioned import PART, id_bucket, compute_scan_bounds
from gridmart.streaming.pit_measures import PitMeasuresStream
from gridmart.streaming.placement import RacePartitioner
from gridmart.streaming.race_weekend import RaceWeekendStream
from gridmart.streaming.runner import read_stream
from gridmart.streaming.sinks import DeduplicatedEventLog, RunningTotals, UpsertTable
from gridmart.tables import MissingTableError, create_small_df
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, feed_table, race, result, make_source
from tests.plans import count_scanned_rows


def get_scanned_writes(df):
    """Return the (partition, generation, write) of each folder the DataFrame reads."""
    pattern = r"part=(-?\d+)/generation=(\d+)/write=(\d+)"
    return {
        tuple(map(int, re.search(pattern, path).groups())) for path in df.inputFiles()
    }


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "live")


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that adds a file to a feed table's landing folder and streams the folder."""

    def land_rows(table, rows):
        folder = str(tmp_path / "landing" / table)
        feed_table(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)
        return read_stream(spark, table, folder, files_per_batch=1)

    return land_rows


def test_csv_lines_are_parsed_or_quarantined_once_across_restarts(
    spark, tmp_path, land
):
    raw_lines = [
        "header",
        '1,2,3,\\N,"",x',
        '1,2,3,4,"open',
        "1,,3,4, 9.5 ,6",
        '1,2,3,\\N,"",x',
    ]
    lines = [
        {"file_name": "lap_times.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    job = CsvIngest(spark, LAP_TIMES, str(tmp_path / "out"))
    for batch in (lines[3:], [*lines[:3], {**lines[1], "file_name": "pit_stops.csv"}]):
        job.start(land("csv_lines", batch)).awaitTermination()
    assert collect_sorted_rows(job.outcomes()) == [
        (2, "loaded", 1, 2, 3, None, "", None),
        (3, "broken", None, None, None, None, None, None),
        (4, "null_key", 1, None, 3, 4, "9.5", 6),
        (5, "loaded", 1, 2, 3, None, "", None),
    ]
    assert collect_sorted_rows(job.loaded(), "line_no") == [(2,), (5,)]
    quarantined = collect_sorted_rows(
        job.quarantined(), "line_no", "line_text", "reason"
    )
    assert quarantined == [(3, raw_lines[2], "broken"), (4, raw_lines[3], "null_key")]


def test_laps_are_deduplicated_when_race_arrives_between_batches(spark, root, land):
    results = [result(1, constructor_id=9), result(2, constructor_id=3)]
    first_batch = [make_event(lap=2), make_event(lap=2), make_event(race_id=2, lap=1)]
    for races, laps in (
        ([race(1)], first_batch),
        ([race(1), race(2)], [make_event(lap=1), *first_batch]),
    ):
        job = LapFactStream(
            spark, make_source(spark, races=races, results=results), root
        )
        job.start(land("lap_times", laps)).awaitTermination()
    assert [row[:6] for row in collect_sorted_rows(job.table())] == [
        (1, 1, 1, 20200503, 1, 3),
        (1, 1, 2, 20200503, 1, 3),
        (2, 1, 1, -1, -1, -1),
    ]


def test_out_of_order_update_splits_existing_version(spark, root, land):
    def make_update(year, code):
        names = {"forename": "Ada", "surname": str(year)}
        return {
            "driver_id": 1,
            "code": code,
            **names,
            "arrived_at": datetime(year, 1, 1),
        }

    job = DriverHistoryStream(spark, root)
    for updates in (
        [make_update(2001, "A"), make_update(2003, "A"), {"driver_id": 2}],
        [make_update(2002, "B")] * 2,
    ):
        job.start(land("drivers", updates)).awaitTermination()
    columns = ("driver_id", "version_no", "code", "full_name", "effective_date")
    assert collect_sorted_rows(job.table(), *columns) == [
        (1, 1, "A", "Ada 2003", date(1900, 1, 1)),
        (1, 2, "B", "Ada 2003", date(2002, 1, 1)),
        (1, 3, "A", "Ada 2003", date(2003, 1, 1)),
        (2, 1, "N/A", None, date(1900, 1, 1)),
    ]


def test_late_result_with_lower_id_becomes_race_winner(spark, root, land):
    early_results = [
        result(5, finish_position=1, time_ms=900, laps=50),
        result(6, finish_position=2, time_ms=1000),
        result(7, race_id=404),
    ]
    late_results = [
        result(4, driver_id=2, finish_position=1, time_ms=700),
        result(8, race_id=None),
    ]
    stop = make_event(stop_no=1)
    batches = [
        ([1, 2], early_results, [stop, stop]),
        ([1, 2, 3], late_results, [stop, make_event(stop_no=2)]),
    ]
    for race_ids, results, stops in batches:
        job = RaceWeekendStream(
            spark, make_source(spark, races=[*map(race, race_ids)]), root
        )
        job.start(land("results", results), land("pit_stops", stops)).awaitTermination()
    assert collect_sorted_rows(job.table()) == [
        (1, 3, 2, 50, 2, 300),
        (2, None, None, None, -1, None),
        (3, None, None, None, -1, None),
    ]


@pytest.mark.parametrize("totals_written", [False, True])
def test_retry_of_partially_applied_batch_is_idempotent(
    spark, root, land, monkeypatch, totals_written
):
    source = make_source(
        spark, races=[race(1), race(2, season=None)], results=[result(1)]
    )
    job = PitMeasuresStream(spark, source, root)
    first_batch = [
        make_event(stop_no=1, duration_ms=20_000),
        make_event(race_id=2, stop_no=1),
    ]
    job.start(land("pit_stops", first_batch)).awaitTermination()

    original_add = RunningTotals.add

    def failing_add(totals, df, scan_bounds, batch_id):
        if totals_written:
            original_add(totals, df, scan_bounds, batch_id)
        raise RuntimeError("power cut")

    second_batch = [
        make_event(stop_no=2, duration_ms=70_000),
        make_event(race_id=404, stop_no=1),
        *first_batch,
    ]
    stops_stream = land("pit_stops", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(RunningTotals, "add", failing_add)
        job.start(stops_stream).awaitTermination()
    job.start(stops_stream).awaitTermination()
    assert collect_sorted_rows(job.table()) == [
        (None, -1, 1, 0, 0, None, 0.0),
        (2020, 3, 2, 1, 90_000, 20_000, 45.0),
    ]


def test_upserts_replace_all_rows_for_key_and_are_compacted(spark, root):
    table = UpsertTable(spark, root, ["id"], compact_after=2)
    first_batch = [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    for rows in (first_batch, [(1, "e")], [(None, "f")], [(2, "g")]):
        updates_df = create_small_df(spark, rows, "id int, text string")
        table.append(updates_df.withColumn(PART, id_bucket("id")))
    assert collect_sorted_rows(table.rows(), "id", "text") == [
        (None, "f"),
        (1, "e"),
        (2, "g"),
    ]
    assert get_scanned_writes(table.rows()) == {(0, 1, 0), (0, 1, 1)}


def test_event_log_is_compacted_and_scans_are_pruned_by_race(spark, root):
    def make_laps(*id_ranges):
        ids_df = union_all(spark.range(*id_range) for id_range in id_ranges)
        return ids_df.selectExpr(
            "id div 100 AS race_id", "int(id % 100) AS lap", "0 AS part"
        )

    event_log = DeduplicatedEventLog(spark, root, ["race_id", "lap"], compact_after=2)
    batches = [
        (0, 600_000),
        (599_999, 600_001),
        (7, 8),
        (600_000, 600_002),
        (600_001, 600_003),
    ]
    for batch_id, id_range in enumerate(batches):
        scan_bounds = compute_scan_bounds(make_laps(id_range), "race_id")
        event_log.add(make_laps(id_range), scan_bounds, batch_id)
    assert (event_log.rows().count(), len(get_scanned_writes(event_log.rows()))) == (
        600_003,
        2,
    )
    assert collect_sorted_rows(
        event_log.added_by(3, scan_bounds), "race_id", "lap"
    ) == [(6000, 1)]

    sparse_bounds = compute_scan_bounds(
        make_laps((100, 101), (500_000, 500_001)), "race_id"
    )
    assert 200 <= count_scanned_rows(event_log.rows(sparse_bounds)) < 60_000


def test_many_noncontiguous_race_ids_scan_only_their_weekly_partition(
    spark, root, monkeypatch
):
    race_date_expr = "date_add(DATE '2020-01-12', int(id % 10) * 7) AS race_date"
    races_df = spark.range(10_000).selectExpr(
        "id AS race_id", "2020 season", "1L circuit_id", race_date_expr
    )
    job = LapFactStream(
        spark, {"races": races_df, "results": feed_table(spark, "results", [])}, root
    )

    def make_laps(batch_races_df, lap_count):
        constant_exprs = "1L AS driver_id", "1 AS lap_position", "1 AS time_ms"
        return batch_races_df.selectExpr(
            "race_id", f"explode(sequence(1, {lap_count})) AS lap", *constant_exprs
        )

    job.apply_batch(make_laps(races_df, 3), 0)
    reads = []
    original_rows = DeduplicatedEventLog.rows

    def record_read(event_log, scan_bounds=None):
        reads.append(original_rows(event_log, scan_bounds))
        return reads[-1]

    monkeypatch.setattr(DeduplicatedEventLog, "rows", record_read)
    job.apply_batch(make_laps(races_df.filter("race_id % 10 = 1"), 4), 1)
    (scanned_df,) = reads
    assert (get_scanned_writes(scanned_df), count_scanned_rows(scanned_df)) == (
        {(20200113, 0, 0)},
        3000,
    )
    assert job.table().count() == 31_000


def test_race_partition_is_stable_when_date_or_period_changes(spark, root):
    def assign_partitions(races, period, race_ids):
        partitioner = RacePartitioner(feed_table(spark, "races", races), root, period)
        assignments_df, scan_bounds = partitioner.place(
            create_small_df(spark, zip(race_ids), "race_id long"), "left"
        )
        assert scan_bounds.parts == {
            partition for _, partition in collect_sorted_rows(assignments_df)
        }
        return collect_sorted_rows(assignments_df)

    initial_assignments = assign_partitions(
        [race(1), race(2, race_date=None)], "week", [1, 1, 2, 20_000]
    )
    assert initial_assignments == [(1, 20200427), (2, -1), (20_000, -2)]
    race_ids = [1, 2, 20_000, 2**40]
    rescheduled_races = [
        race(race_id, race_date=date(2021, 8, 8)) for race_id in race_ids
    ]
    assert assign_partitions(rescheduled_races, "year", race_ids) == [
        *initial_assignments,
        (2**40, 20210101),
    ]


@pytest.mark.parametrize(
    "step, compactions",
    [("move", 1), ("write_text", 2)],
    ids=["appending", "compacting"],
)
def test_write_retry_is_idempotent_and_only_partitions_over_threshold_are_compacted(
    spark, root, monkeypatch, step, compactions
):
    event_log = DeduplicatedEventLog(spark, root, ["race_id", "lap"], compact_after=1)

    def add_batch(batch_id, *race_ids):
        rows = [(race_id, batch_id, race_id) for race_id in race_ids]
        laps_df = create_small_df(spark, rows, "race_id long, lap int, part int")
        event_log.add(laps_df, compute_scan_bounds(laps_df, "race_id"), batch_id)

    original_method = getattr(FileSystem, step)

    def failing_method(fs, path, argument):
        if "part=2" in path:
            raise OSError("power cut")
        original_method(fs, path, argument)

    add_batch(0, 1, 2, 3)
    snapshot_df = event_log.rows()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, step, failing_method)
        add_batch(1, 1, 2)
    add_batch(1, 1, 2)
    assert collect_sorted_rows(event_log.rows(), "race_id", "lap") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
    ]
    add_batch(2, 1, 2)
    assert get_scanned_writes(event_log.rows()) == {
        (1, compactions, 0),
        (2, 2, 0),
        (3, 0, 0),
    }
    assert (event_log.rows().count(), snapshot_df.count()) == (7, 3)
    compacted_folders = [
        folder for folder in event_log.obsolete_folders() if "_staged" not in folder
    ]
    old_generations = [
        *((1, generation) for generation in range(compactions)),
        (2, 0),
        (2, 1),
    ]
    assert compacted_folders == [
        f"{root}/part={p}/generation={g}" for p, g in old_generations
    ]


def test_table_is_missing_until_first_batch_and_empty_batch_creates_it(spark, root):
    job = PitMeasuresStream(spark, make_source(spark), root)
    with pytest.raises(MissingTableError):
        job.table()
    job.apply_batch(feed_table(spark, "pit_stops", []), 0)
    assert job.table().collect() == []
