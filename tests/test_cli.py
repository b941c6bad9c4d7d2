"""Tests for the CLI jobs, chained as in a nightly run."""

from __future__ import annotations

import json
import shlex
import shutil
from datetime import datetime

import pytest

from gridmart import plain_sql
from gridmart.cli import parse_args
from gridmart.plans.full_load import LoadValidationError
from gridmart.session import run_in_parallel
from gridmart.sources.store import TableStore
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import make_event, write_feed


def run(spark, command_line):
    args = parse_args(shlex.split(command_line))
    return args.command(spark, args)


@pytest.fixture(scope="module")
def warehouses(spark, small_feed, tmp_path_factory):
    """Load all three warehouses, process the cube and return their parent directory."""
    root = tmp_path_factory.mktemp("warehouses")
    load_commands = [
        f"load-star --feed {small_feed} --to {root}/star --by-season --database nightly",
        f"load-constellation --feed {small_feed} --to {root}/constellation",
        f"load-history --feed {small_feed} --to {root}/history --as-of 2022-01-01",
    ]
    run_in_parallel(spark, lambda command_line: run(spark, command_line), load_commands)
    run(spark, f"process-cube --star {root}/star --to {root}/cube")
    return root


def test_reports_on_stored_warehouses_match_reference_sql(
    spark, small_feed, warehouses, store
):
    warehouse_names = ("star", "constellation", "cube", "history")
    warehouse_args = " ".join(
        f"--{name} {warehouses}/{name}" for name in warehouse_names
    )
    row_counts = dict(
        run(
            spark, f"report {warehouse_args} --feed {small_feed} --to {store.root}"
        ).collect()
    )

    assert row_counts.pop("load_log") == 1 and row_counts.pop("version_history") == 2
    assert len(row_counts) == 36
    statements = plain_sql.load_statements()
    for report, row_count in row_counts.items():
        expected_dtypes, expected = run_sql(small_feed, statements[report])
        assert (store[report].dtypes, row_count) == (expected_dtypes, len(expected))
        assert_same_rows(store[report].collect(), expected)


def test_existing_lap_is_linked_to_late_arriving_driver(spark, tmp_path, store):
    drivers = [{"driver_id": 1, "arrived_at": datetime(2021, 1, 1)}]
    feed = write_feed(
        tmp_path / "feed", drivers=drivers, lap_times=[make_event(lap=1)] * 2
    )

    def run_and_collect_laps(command, options):
        run(spark, f"{command} --feed {feed} --to {store.root} {options}")
        return collect_sorted_rows(store["fact_lap_time"], "audit_key", "driver_key")

    assert run_and_collect_laps("load-history", "--as-of 2020-06-01") == [(1, -1)]
    assert run_and_collect_laps("load-history", "--source-system live") == [
        (1, -1),
        (2, 1),
    ]
    assert collect_sorted_rows(store["dim_audit"], "audit_key", "source_system") == [
        (1, feed),
        (2, "live"),
    ]
    assert run_and_collect_laps("repair-history", "") == [(3, 1)]


def test_cli_options_set_report_parameters(spark, warehouses, store):
    report_args = "--top-drivers 2 --teams Vorlanti"
    run(spark, f"report --star {warehouses}/star --to {store.root} {report_args}")
    assert store["top_winners"].count() == 2
    assert collect_sorted_rows(store["team_wins_by_decade"], "constructor_name") == [
        ("Vorlanti",)
    ]


def test_sql_on_catalog_tables_returns_top_winners(spark, small_feed, warehouses):
    template = """SELECT full_name, sum(is_win) AS wins FROM {0}fact_race_result
                  JOIN {0}dim_driver USING (driver_key) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""
    _, winners = run_sql(small_feed, plain_sql.load_statements()["top_winners"])
    expected = [row[1:3] for row in winners[:5]]
    assert spark.sql(template.format("nightly.")).collect() == expected
    result_df = run(spark, f"sql --warehouse {warehouses}/star '{template.format('')}'")
    assert result_df.collect() == expected


def test_custom_summary_serves_query_without_star_schema(
    spark, small_feed, warehouses, tmp_path
):
    summary_spec = {
        "group": "race_result",
        "name": "era",
        "by": ["decade"],
        "measures": ["finish_rate"],
    }
    (design_path := tmp_path / "design.json").write_text(json.dumps([summary_spec]))
    run(
        spark,
        f"summarize-cube --star {warehouses}/cube --design {design_path} --to {tmp_path}",
    )
    query_args = (
        f"--by decade --measures entries finishes finish_rate --to {tmp_path}/out"
    )
    run(spark, f"ask-cube --summaries {tmp_path} --star {tmp_path}/absent {query_args}")
    _, expected = run_sql(
        small_feed, plain_sql.load_statements()["cube_finish_by_decade"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").collect(), expected)


def test_compare_reports_rows_missing_from_stale_history(spark, warehouses, store):
    warehouse_args = " ".join(
        f"--{name} {warehouses}/{name}" for name in ("star", "constellation", "history")
    )
    assert run(spark, f"compare {warehouse_args} --to {store.root}").count() == 5
    assert (
        not store["differences"].filter("history_rows = 0 AND star_rows > 0").isEmpty()
    )


def test_history_load_fails_on_orphans_in_refuse_mode(spark, tmp_path, store):
    feed = write_feed(tmp_path / "feed", lap_times=[make_event(lap=1, driver_id=404)])
    with pytest.raises(LoadValidationError, match="lap_times.driver_id"):
        run(spark, f"load-history --feed {feed} --to {store.root} --orphans refuse")
    assert list(store) == ["dim_audit", "held_rows"]


def test_check_stores_findings_and_fails_in_strict_mode(spark, small_feed, store):
    command_line = f"check --feed {small_feed} --to {store.root}"
    with pytest.raises(SystemExit, match="orphaned_ids"):
        run(spark, f"{command_line} --strict")
    row_counts = dict(run(spark, command_line).collect())
    _, orphans = run_sql(small_feed, plain_sql.load_statements()["check_references"])
    assert len(row_counts) == len(store) == 4 and row_counts["orphaned_ids"] == len(
        orphans
    )


def test_stream_output_is_partitioned_by_configured_period(spark, small_feed, tmp_path):
    (tmp_path / "lap_times").mkdir()
    output_dir = tmp_path / "live"
    command_line = f"stream laps --feed {small_feed} --landing {tmp_path} --to {output_dir} --period year"
    with pytest.raises(SystemExit, match="nothing has landed"):
        run(spark, command_line)
    shutil.copyfile(
        f"{small_feed}/lap_times.parquet", tmp_path / "lap_times" / "first.parquet"
    )
    _, laps = run_sql(
        small_feed, "SELECT DISTINCT race_id, driver_id, lap FROM lap_times"
    )
    assert collect_sorted_rows(run(spark, command_line)) == [("laps", len(laps))]
    assert {
        partition.name[-4:] for partition in output_dir.glob("lap_fact/part=[12]*")
    } == {"0101"}


@pytest.mark.parametrize(
    "line",
    ["load-star --to x", "report --to x", "stream laps --landing x --to x", "sql x"],
)
def test_job_exits_when_required_input_is_missing(spark, line):
    with pytest.raises(SystemExit):
        run(spark, line)
