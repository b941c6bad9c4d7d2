"""Tests for the cube's pre-aggregated summary tables at selected grains."""

from __future__ import annotations

import pytest

from gridmart.olap.model import Summary
from gridmart.olap.racing import GEOGRAPHY, MODEL, build_racing_cube
from gridmart.olap.summaries import (
    SUMMARIES_TABLE,
    store_summaries,
    read_summarized_cube,
)
from gridmart.plans.full_load import write_warehouse
from gridmart.sources.feed import read_source
from gridmart.sources.store import TableStore
from gridmart.warehouse.star import build_star
from tests.comparison import assert_same_rows, collect_sorted_rows

SUMMARIES = [
    Summary("race_result", "season", ("season",), ("win_rate",)),
    Summary("race_result", "country", ("country",), ("wins", "best_grid")),
    Summary(
        "race_result", "circuit", ("season", "circuit_key"), ("win_rate", "points")
    ),
    Summary(
        "race_result",
        "race",
        ("race_key", "circuit_key"),
        ("win_rate", "points", "best_grid"),
    ),
    Summary("pit_stop", "season", ("season",), ("avg_pit_seconds",)),
]


@pytest.fixture(scope="module")
def star(spark, sample_feed):
    store = TableStore.scratch(spark, "star")
    tables = build_star(read_source(spark, sample_feed))
    write_warehouse(tables, store, ("fact_race_result", "fact_pit_stop"))
    return store


@pytest.fixture(scope="module")
def summaries(spark, star):
    store = TableStore.scratch(spark, "summaries")
    store_summaries(
        MODEL, star, [Summary("race_result", "dropped", (), ("entries",))], store
    )
    store_summaries(MODEL, star, SUMMARIES, store)
    return store


def test_summaries_are_built_from_smallest_parent_and_exclude_ratios(summaries):
    catalog_rows = summaries[SUMMARIES_TABLE].collect()
    assert {(row.group_name, row.name): row.computed_from for row in catalog_rows} == {
        ("race_result", "race"): "fact",
        ("race_result", "circuit"): "race",
        ("race_result", "country"): "race",
        ("race_result", "season"): "circuit",
        ("pit_stop", "season"): "fact",
    }
    row_counts = {
        f"summary_{row.group_name}_{row.name}": row.row_count for row in catalog_rows
    }
    assert row_counts == {
        summary.table: summaries[summary.table].count() for summary in SUMMARIES
    }
    assert summaries[SUMMARIES[0].table].columns == ["season", "wins", "entries"]


@pytest.mark.parametrize(
    "by, measures, members, served_from",
    [
        ([], ["entries"], {}, ["season"]),
        (["season"], ["win_rate", "avg_pit_seconds"], {}, ["season", "season"]),
        (["season"], ["points"], {}, ["circuit"]),
        (["season"], ["wins"], {"country": "Italy"}, ["circuit"]),
        (["country"], ["best_grid"], {}, ["country"]),
        (["season", "city"], ["best_grid"], {"round_no": 1}, ["race"]),
        (["code"], ["wins"], {}, ["fact"]),
        (["season"], ["laps", "stop_count"], {}, ["fact", "season"]),
    ],
)
def test_query_uses_smallest_covering_summary_and_matches_fact_totals(
    star, summaries, by, measures, members, served_from
):
    facts = star if "fact" in served_from else {}
    cube = read_summarized_cube(MODEL, facts, summaries).slice(**members)
    assert list(cube.served_from(by, measures).values()) == served_from
    actual_df, expected_df = (
        c.totals(by, measures) for c in (cube, build_racing_cube(star).slice(**members))
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_rollup_from_summaries_matches_fact_rollup(star, summaries):
    cubes = read_summarized_cube(MODEL, {}, summaries), build_racing_cube(star)
    actual, expected = (
        collect_sorted_rows(cube.rollup({"level": GEOGRAPHY}, ["points"]))
        for cube in cubes
    )
    assert actual == expected


@pytest.mark.parametrize(
    "design",
    [
        [Summary("lap_time", "team", ("constructor_key",), ("lap_count",))],
        [Summary("lap_time", "wins", (), ("wins",))],
        [Summary("weather", "all", (), ("wins",))],
        [SUMMARIES[0], SUMMARIES[0]],
    ],
)
def test_rejects_invalid_summary_definitions(store, design):
    with pytest.raises(ValueError):
        store_summaries(MODEL, {}, design, store)
