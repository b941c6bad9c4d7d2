"""Loading CSV deliveries. The files, and the damage to them, are made up for the tests."""

from __future__ import annotations

from gridmart.plans.full_load import export_constellation, reconcile_delivery
from gridmart.plans.source_load import load_source
from gridmart.session import overriding
from gridmart.sources.csv_files import read_csv_folder
from gridmart.sources.delivery import REJECTED_LINES
from gridmart.sources.layouts import DELIVERED_FILES
from tests.comparison import collect_sorted_rows
from tests.plans import physical_plan

TEAM_LINES = [
    "id,ref,name,nationality,url",
    '1,alder," Alder, ""Équipe"" ",\\N,',
    " 01 ,again,Later,x,y",
    "abc,ref,No key,x,y",
    '2,ref,"Open quote,x,y',
    "3,too,short",
    "",
]


def write_delivery(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    lines = [f"{line_no},{'x' * (line_no % 17)}" for line_no in range(1, 2001)]
    folder = write_delivery(tmp_path / "in", long=lines, short=["head\r", "row\r"])
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_csv_folder(spark, folder, read_as={"short.csv": "tiny.csv"})
    assert "partitioning" not in physical_plan(lines_df)
    actual = collect_sorted_rows(lines_df)
    expected = [
        ("long.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == [*expected, ("tiny.csv", 1, "head"), ("tiny.csv", 2, "row")]


def test_every_line_is_loaded_or_quarantined_and_load_is_idempotent(
    spark, tmp_path, store
):
    standings = ["header", "1,\\N,1,0,1,1,0", "2,5,7,0,1,1,0"]
    folder = write_delivery(
        tmp_path / "in",
        constructors=TEAM_LINES,
        constructor_standings=standings,
        other=["a", "b"],
    )
    reports = [
        collect_sorted_rows(load_source(read_csv_folder(spark, folder), store))
        for _ in range(2)
    ]

    assert reports[0] == reports[1]
    counts_by_file = {row[0]: row[1:] for row in reports[0]}
    assert counts_by_file.pop("constructors.csv") == (6, 3, 1, 1, 1, 0, "MISMATCH")
    assert counts_by_file.pop("constructor_standings.csv") == (2, 0, 0, 0, 2, 1, "OK")
    assert list(counts_by_file.values()) == [(0, 0, 0, 0, 0, 0, "OK")] * 12

    assert collect_sorted_rows(store["constructors"]) == [
        (1, "alder", 'Alder, "Équipe"', None, "")
    ]
    expected_reasons = ["repeated_key", "null_key", "broken", "broken", "broken"]
    rejected_rows = collect_sorted_rows(
        store[REJECTED_LINES], "line_no", "line_text", "reason"
    )
    assert rejected_rows == list(zip(range(3, 8), TEAM_LINES[2:], expected_reasons))
    for layout in DELIVERED_FILES:
        assert store[layout.name].dtypes == list(layout.types.items())


def test_constellation_export_preserves_source_text(spark, tmp_path):
    lines_df = read_csv_folder(
        spark, write_delivery(tmp_path / "in", constructors=TEAM_LINES)
    )
    row_counts = collect_sorted_rows(
        export_constellation(lines_df, f"{tmp_path}/out"), "table_name", "row_count"
    )

    assert [row for row in row_counts if row[1]] == [
        ("dim_constructor", 1),
        ("dim_session_type", 2),
    ]
    assert len(row_counts) == len(list((tmp_path / "out").iterdir())) == 13
    teams_df = spark.read.csv(
        f"{tmp_path}/out/dim_constructor", header=True, escape='"'
    )
    assert collect_sorted_rows(teams_df) == [
        ("1", "1", "alder", ' Alder, "Équipe" ', None)
    ]


def test_row_count_reconciliation_flags_incomplete_and_missing_files(spark, tmp_path):
    files = {"constructors": TEAM_LINES[:2], "statuses": ["header", "1,Finished"]}
    lines_df = read_csv_folder(spark, write_delivery(tmp_path / "in", **files))
    expected_counts = {"constructors": 2, "statuses": 1, "lap_times": 5}
    assert collect_sorted_rows(
        reconcile_delivery(lines_df, expected_counts, f"{tmp_path}/out")
    ) == [
        ("source", "constructors", 2, 1, -1, "MISMATCH"),
        ("source", "lap_times", 5, 0, -5, "MISMATCH"),
        ("source", "statuses", 1, 1, 0, "OK"),
        ("star", "dim_constructor", 2, 1, -1, "MISMATCH"),
        ("star", "dim_status", 1, 1, 0, "OK"),
        ("star", "fact_lap_time", 5, 0, -5, "MISMATCH"),
    ]
