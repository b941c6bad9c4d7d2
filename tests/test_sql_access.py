"""Tests for SQL queries over streaming output tables and a refreshed cube."""

from __future__ import annotations

import pytest

from gridmart.plans.cube_refresh import refresh_cube
from gridmart.plans.sql_access import answer_sql, read_live_tables
from gridmart.streaming.lap_fact import LapFactStream
from gridmart.streaming.pit_measures import PitMeasuresStream
from gridmart.tables import MissingTableError
from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, feed_table, result, make_source


def test_live_tables_join_to_warehouse_and_exclude_superseded_rows(
    spark, store, tmp_path
):
    source = make_source(spark, results=[result(1)])
    live_dir = f"{tmp_path}/live"
    with pytest.raises(MissingTableError):
        read_live_tables(spark, live_dir)

    laps_df = feed_table(spark, "lap_times", [make_event(lap=1)] * 2)
    LapFactStream(spark, source, live_dir).apply_batch(laps_df, 0)
    for batch_id in (0, 1):
        pit_stops_df = feed_table(spark, "pit_stops", [make_event(stop_no=batch_id)])
        PitMeasuresStream(spark, source, live_dir).apply_batch(pit_stops_df, batch_id)
    assert list(read_live_tables(spark, live_dir)) == [
        "live_lap_fact",
        "live_pit_measures",
    ]
    assert collect_sorted_rows(
        answer_sql(spark, "SELECT lap FROM live_lap_fact", live=live_dir)
    ) == [(1,)]

    store.replace("teams", source["constructors"])
    query = """SELECT constructor_name, stop_count
                  FROM live_pit_measures JOIN teams USING (constructor_id)"""
    assert collect_sorted_rows(
        answer_sql(spark, query, store.root, live_dir, "beside_live")
    ) == [("Alder", 2)]
    assert not spark.catalog.tableExists("live_pit_measures")


def test_refreshed_cube_exposes_only_current_cells(spark, store):
    for results in ([result(1)], [result(1), result(2)]):
        refresh_cube(make_source(spark, results=results), store)
    query = (
        "SELECT code, entries FROM agg_race_result JOIN dim_driver USING (driver_key)"
    )
    assert collect_sorted_rows(
        answer_sql(spark, query, store.root, database="refreshed")
    ) == [("AAA", 2)]
