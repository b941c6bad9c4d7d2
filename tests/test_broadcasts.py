"""Tests that dimensions that grow with the fact tables are broadcast only while they are small."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from gridmart.operators import lookups
from gridmart.plans.full_load import write_warehouse
from gridmart.plans.history_load import HistoryLoad
from gridmart.plans.report_run import build_cube_reports, star_reports
from gridmart.quality.comparison import compare_warehouses
from gridmart.reports.history import lineage
from gridmart.sources.feed import read_source
from gridmart.warehouse import constellation, star
from tests.made_up import make_event, result, write_feed
from tests.plans import physical_plan, written_plans

JUNE = datetime(2020, 6, 1)


@pytest.fixture
def source(spark, tmp_path):
    feed_dir = write_feed(
        tmp_path / "feed", results=[result(1)], lap_times=[make_event(lap=1)]
    )
    return read_source(spark, feed_dir, keep_lap_copies=True)


@pytest.fixture
def all_large(monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)


def find_broadcast_dimensions(plan):
    return set(
        re.findall(r"BroadcastHashJoin \[(race|driver|constructor)_\w+#\w+\]", plan)
    )


def test_small_dimensions_are_broadcast(source):
    plan = physical_plan(star.build_star(source)["fact_race_result"])
    assert find_broadcast_dimensions(plan) == {"race", "driver", "constructor"}


def test_full_load_and_comparison_do_not_broadcast_large_dimensions(
    source, store, all_large
):
    tables = star.build_star(source)
    write_warehouse(tables, store, star.FACT_TABLES)
    enriched_df = constellation.build_constellation(source)["fact_result"]
    diff_df = compare_warehouses(store, store, store)
    for df in (tables["fact_race_result"], enriched_df, diff_df):
        assert not find_broadcast_dimensions(physical_plan(df))
    assert store["fact_race_result"].count() == 1 and diff_df.isEmpty()


def test_standard_reports_do_not_broadcast_large_dimensions(source, store, all_large):
    write_warehouse(star.build_star(source), store, star.FACT_TABLES)
    for report_df in (
        star_reports(store)["top_winners"],
        build_cube_reports(store)["cube_top_drivers"],
    ):
        assert not find_broadcast_dimensions(physical_plan(report_df))


def test_history_load_does_not_broadcast_large_dimensions(source, store, all_large):
    load = HistoryLoad(
        store, ["dim_race", "dim_driver", "dim_constructor", "fact_lap_time"]
    )
    with written_plans() as plans:
        load.run(source, JUNE)
    lap_plans = [plan for plan in plans if "block#" in plan]
    assert lap_plans and not find_broadcast_dimensions("".join(lap_plans))
    foreign_keys_df = store["fact_lap_time"].select(
        "race_key", "driver_key", "constructor_key"
    )
    assert foreign_keys_df.collect() == [(1, 1, 1)]


def test_lineage_does_not_broadcast_large_dimensions(source, store, all_large):
    HistoryLoad(store).run(source, JUNE)
    lineage_df = lineage(store)
    assert not find_broadcast_dimensions(physical_plan(lineage_df))
    assert sum(row.stored_rows for row in lineage_df.collect()) == 2
