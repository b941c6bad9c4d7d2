"""Tests for the query plan properties that let jobs scale to large and skewed tables."""

from __future__ import annotations

import inspect
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from gridmart.operators.changes import filter_new_rows
from gridmart.operators.groups import attach_aggregates, get_latest_rows
from gridmart.operators.lookups import OnMiss
from gridmart.operators.versions import as_first_versions
from gridmart.plans.history_load import HistoryLoad
from gridmart.quality.queries import check_unique
from gridmart.reports import cube_queries
from gridmart.reports import queries as reports
from gridmart.session import overriding
from gridmart.sources.feed import read_source, snapshot
from gridmart.warehouse import queries as warehouse
from gridmart.warehouse.constellation import constellation_view
from gridmart.warehouse.dimensions import CONSTRUCTOR
from gridmart.warehouse.fact_keys import FactKeys
from gridmart.warehouse.facts import with_pole_gaps
from tests.comparison import collect_sorted_rows
from tests.made_up import LARGE_TABLE_CONF, LONG_AGO, make_event, make_feed, result
from tests.plans import optimized_plan, physical_plan, written_plans

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
SKEW_JOIN_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

QUERIES = [
    *(
        query
        for module in (reports, cube_queries)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    ),
    warehouse.point_in_time_laps,
]


@pytest.fixture
def plan_of(capsys):
    """Provide a helper returning a DataFrame's physical plan text, or its executed plan if ``run`` is set."""

    def get_plan(df, run=False):
        if run:
            df.collect()
        capsys.readouterr()
        df.explain("simple" if run else "formatted")
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_in_memory_joins_and_python_udfs(spark, small_feed, plan_of, query):
    with overriding(spark, LARGE_TABLE_CONF):
        plan = plan_of(query(spark, small_feed))
    assert not re.search("Broadcast|ShuffledHashJoin|Cartesian|Python", plan)


def test_report_prunes_columns_and_pushes_down_season_filter(
    spark, small_feed, plan_of
):
    plan = plan_of(reports.team_points(spark, small_feed))
    assert "EqualTo(season,2024)" in plan
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("url|forename|fastest_lap|time_text|status_text", read_schemas)


def test_lap_fact_shuffles_laps_once(spark, small_feed, plan_of):
    with overriding(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            constellation_view(read_source(spark, small_feed))["fact_lap_time"]
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search(r"\blap#", columns)
    ]


def lap_fact(spark, source_dir):
    return constellation_view(read_source(spark, source_dir))["fact_lap_time"]


@pytest.mark.parametrize(
    "query",
    [lap_fact, warehouse.point_in_time_laps],
)
def test_deduplicated_laps_are_scanned_once(spark, small_feed, plan_of, query):
    with overriding(spark, LARGE_TABLE_CONF):
        plan = plan_of(query(spark, small_feed), run=True)
    assert len(re.findall(r"FileScan parquet \[[^]]*lap_position", plan)) == 1


def test_join_to_aggregate_splits_skewed_partition(spark, plan_of):
    skewed_key = F.expr("IF(id % 3 = 0, 1, id % 500) AS key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("sent")
    )
    with overriding(spark, SKEW_JOIN_CONF):
        joined_dfs = [
            attach_aggregates(df, df, ["key"], first_sent="min(sent)"),
            df.join(get_latest_rows(df, ["key"], "sent"), "key"),
        ]
        assert all(
            "skew=true" in plan_of(joined_df, run=True) for joined_df in joined_dfs
        )


@pytest.mark.parametrize("on_miss", [OnMiss.DROP_ROW, OnMiss.UNKNOWN_MEMBER])
def test_hot_and_null_constructor_ids_are_spread_across_partitions_without_aqe(
    spark, on_miss
):
    constructor_id_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS constructor_id"
    )
    results_df = spark.range(30_000).selectExpr(
        "id AS result_id", "id div 10 AS race_id", constructor_id_expr
    )
    race_exprs = ("id AS race_id", "id AS race_key", "1 AS season", "1 AS circuit_id")
    constructors_df = spark.range(401).selectExpr(
        "nullif(id, 400) AS constructor_id", "id constructor_key"
    )
    dimensions = {
        "dim_race": spark.range(3000).selectExpr(
            *race_exprs, "DATE '2020-05-03' AS race_date"
        ),
        "dim_constructor": as_first_versions(constructors_df),
    }
    versioned_dimensions = (CONSTRUCTOR,) if on_miss is OnMiss.UNKNOWN_MEMBER else ()
    baseline_keys = FactKeys(dimensions, on_miss, versioned=versioned_dimensions)

    def run_lookup(fact_keys):
        keyed_df = fact_keys.attach(results_df, CONSTRUCTOR)
        rows = collect_sorted_rows(
            keyed_df.select("result_id", "constructor_key", F.spark_partition_id())
        )
        max_partition_size = max(Counter(row[2] for row in rows).values())
        return [row[:2] for row in rows], max_partition_size / len(rows)

    no_aqe_conf = {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    with overriding(spark, no_aqe_conf):
        skew_aware_keys = baseline_keys.spreading(results_df, hot_rows=2000)
        (expected, baseline_max_share), (actual, max_share) = run_lookup(
            baseline_keys
        ), run_lookup(skew_aware_keys)
    assert {column: set(ids) for column, ids in skew_aware_keys.hot.items()} == {
        "constructor_id": {7, None}
    }
    assert actual == expected and max_share < 0.16 and baseline_max_share > 0.33


def test_pole_gaps_for_skewed_race_are_spread_across_partitions(spark):
    race_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS race_id"
    lap_time_exprs = (
        "int(nullif(id % 997, 0)) + 80000 AS best_lap_ms",
        "1 AS q2_ms",
        "1 AS q3_ms",
    )
    qualifying_df = spark.range(30_000).selectExpr(
        "id AS qualify_id", race_id_expr, *lap_time_exprs
    )
    baseline_keys = FactKeys({}, OnMiss.NULL_KEY)

    def compute_gaps(fact_keys):
        gaps_df = with_pole_gaps(qualifying_df, fact_keys)
        rows = gaps_df.select("*", F.spark_partition_id()).collect()
        max_partition_size = max(Counter(row[-1] for row in rows).values())
        return (
            gaps_df.dtypes,
            Counter(row[:-1] for row in rows),
        ), max_partition_size / len(rows)

    with overriding(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        expected, baseline_max_share = compute_gaps(baseline_keys)
        actual, max_share = compute_gaps(
            baseline_keys.spreading(qualifying_df, hot_rows=2000)
        )
    assert actual == expected and max_share < 0.2 and baseline_max_share > 0.33


@pytest.mark.parametrize(
    "query, member",
    [
        (reports.team_wins_by_decade, "constructor_id"),
        (reports.team_wins_by_continent, "constructor_id"),
        (reports.qualifying_gap_by_team, "race_id"),
        (reports.title_race_progress, "driver_id"),
    ],
)
def test_report_filters_with_semi_join_before_lookups(spark, small_feed, query, member):
    plan_above_fact_scan = optimized_plan(query(spark, small_feed)).split("Relation")[0]
    assert re.findall(r"Join (\w+), \((\w+)#", plan_above_fact_scan)[-1] == (
        "LeftSemi",
        member,
    )


def test_wins_crosstab_filters_teams_before_lookups(spark, small_feed):
    with written_plans() as plans:
        cube_queries.cube_wins_crosstab(spark, small_feed)
    joins = re.findall(r"Join \[(\w+)#.*\], (\w+)", plans[0].split("FileScan")[0])
    assert joins[-1] == ("constructor_id", "LeftSemi")


@pytest.mark.parametrize(
    "query, table",
    [(reports.top_winners, "drivers"), (reports.fastest_pit_team, "constructors")],
)
def test_report_scans_name_lookup_dimension_once(
    spark, small_feed, plan_of, query, table
):
    assert plan_of(query(spark, small_feed)).count(f"/{table}.parquet") == 1


def test_fastest_lap_query_skips_deduplication(spark, small_feed):
    assert "collect_set" not in physical_plan(
        cube_queries.cube_pit_and_lap(spark, small_feed)
    )


def test_uniqueness_check_shuffles_only_candidate_duplicate_laps(spark, small_feed):
    plan_above_lap_scan = physical_plan(check_unique(spark, small_feed)).split(
        "FileScan"
    )[0]
    assert plan_above_lap_scan.rindex("Exchange") < plan_above_lap_scan.index(
        "LeftSemi"
    )


def test_stored_keys_are_deduplicated_before_anti_join(spark):
    stored_df = spark.range(9).selectExpr("id % 2 AS id")
    assert "Aggregate" in optimized_plan(
        filter_new_rows(spark.range(3), stored_df, ["id"])
    )


def test_key_lookups_run_before_explode_for_laps_with_duplicates(spark):
    laps = [
        make_event(lap=1, time_ms=90),
        make_event(lap=1, time_ms=90),
        make_event(lap=70),
    ]
    feed = make_feed(
        spark, lap_times=[*laps, make_event(lap=1, driver_id=404)], results=[result(1)]
    )
    fact_df = constellation_view(snapshot(feed, keep_lap_copies=True))["fact_lap_time"]
    plan = optimized_plan(fact_df)
    assert plan.count("Generate inline") == 1 and plan.index("Generate") < plan.index(
        "Join"
    )
    expected = constellation_view(snapshot(feed))["fact_lap_time"].collect()
    assert len(expected) == 3 and Counter(fact_df.collect()) == Counter(expected)


def test_history_load_does_not_shuffle_laps_after_explode(spark, store):
    feed = make_feed(
        spark,
        lap_times=[
            make_event(lap=1),
            make_event(lap=2),
            make_event(lap=1, race_id=404),
        ],
    )
    load = HistoryLoad(store, ["dim_race", "fact_lap_time"])
    with written_plans() as plans:
        load.apply(snapshot(feed, keep_lap_copies=True), LONG_AGO, audit_key=1)
    ((after_explode, before_explode),) = [
        plan.split("Generate inline") for plan in plans if "inline" in plan
    ]
    assert "Exchange" not in after_explode and "REBALANCE" in before_explode
    assert collect_sorted_rows(store["fact_lap_time"], "race_range", "lap") == [
        (-1, 1),
        (0, 1),
        (0, 2),
    ]


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, store, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    recorded_values = []
    original_parquet = DataFrameWriter.parquet

    def record_conf_and_write(writer, *args, **kwargs):
        recorded_values.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    df = spark.range(0, 200, numPartitions=1).selectExpr("id", "int(id % 20) AS part")
    store.append("numbers", df, ["part"])
    assert recorded_values[0] > 1 and spark.conf.get(conf_key) == "0"
    assert collect_sorted_rows(store["numbers"]) == collect_sorted_rows(df)
