"""What a checked reload of the constellation writes. All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from gridmart.plans.checked_publish import publish_checked
from gridmart.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, make_source


@pytest.mark.parametrize("by_season, writes", [(False, 1), (True, 2)])
def test_valid_laps_are_rewritten_only_for_partitioning(
    spark, store, tmp_path, monkeypatch, by_season, writes
):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    laps = [
        make_event(lap=1, time_ms=90),
        make_event(lap=2),
        make_event(lap=3, driver_id=404),
    ]
    quarantine = TableStore(spark, str(tmp_path / "quarantine"))
    report_df = publish_checked(
        make_source(spark, lap_times=laps), store, quarantine, False, by_season
    )

    assert (1, "fact_lap_time", 1, 1, 0, 1) in collect_sorted_rows(report_df)
    assert collect_sorted_rows(store["fact_lap_time"], "season", "lap", "time_ms") == [
        (2020, 1, 90)
    ]
    assert (
        "fault" not in store["fact_lap_time"].columns
        and store["fact_pit_stop"].isEmpty()
    )
    quarantined_rows = collect_sorted_rows(quarantine["fact_lap_time"], "lap", "fault")
    assert quarantined_rows == [(2, "null_value"), (3, "bad_key")]
    assert (
        sum(
            "lap_position" in columns and "run_no" not in columns
            for columns in written_columns
        )
        == writes
    )
