"""Records over several lines. The files, and the damage to them, are made up for the tests."""

from __future__ import annotations

import random

import pytest

from gridmart.plans.source_load import load_csv_folder
from gridmart.session import overriding
from gridmart.sources.csv_files import read_csv_folder
from gridmart.sources.delivery import REJECTED_LINES, split_lines
from tests.comparison import collect_sorted_rows
from tests.made_up import LARGE_TABLE_CONF
from tests.plain_csv import read_records


def read_records_by_file(spark, folder, split_bytes, **options):
    """Parse two-column CSV files and return their records by file name, in ``read_records`` format."""
    conf = {"spark.sql.files.maxPartitionBytes": str(split_bytes), **LARGE_TABLE_CONF}
    with overriding(spark, conf):
        rows = collect_sorted_rows(
            split_lines(read_csv_folder(spark, str(folder), **options))
        )
    records_by_file = {}
    for file_name, line_no, text, fields in rows:
        parse_result = (
            ("ok", fields) if fields and len(fields) == 2 else ("broken", None)
        )
        records_by_file.setdefault(file_name, []).append(
            (line_no, text.count("\n") + 1, *parse_result)
        )
    return records_by_file


@pytest.mark.parametrize("split_bytes", [173, 1999, 10**6])
def test_fuzzed_csv_matches_sequential_parser_at_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "é",
        "\r",
        '1,"a\n',
        'b"\n',
        '","\n',
        '"\n',
        '"x",y\n',
    ]
    file_names = ("statuses.csv", "seasons.csv")
    file_contents = {
        name: "".join(rng.choices(fragments, k=1500)) for name in file_names
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    actual = read_records_by_file(spark, tmp_path, split_bytes, crlf=False)
    assert actual == {
        name: read_records(text, 2) for name, text in file_contents.items()
    }
    assert sum(line_count > 1 for _, line_count, *_ in actual["seasons.csv"]) > 10


def test_ambiguous_record_boundaries_are_resolved_across_splits(spark, tmp_path):
    # Any line could start or end a record, so only its position in the file resolves the ambiguity.
    text = 'id,"header\n' + '\n,"\n' * 301
    (tmp_path / "statuses.csv").write_text(text)
    (actual,) = read_records_by_file(spark, tmp_path, 101).values()
    assert actual == read_records(text, 2)
    assert sum(status == "ok" for _, _, status, _ in actual) == 150


def test_reads_multipart_file_with_crlf_line_endings(spark, tmp_path):
    parts = {"part-9": 'id,text\r\n1,"a\r\n', "part-10": 'b"\r\n2,c\r\n'}
    (tmp_path / "status.csv").mkdir()
    for name, text in parts.items():
        (tmp_path / "status.csv" / name).write_bytes(text.encode())
    assert read_records_by_file(
        spark, tmp_path, 7, read_as={"status.csv": "statuses.csv"}
    ) == {"statuses.csv": [(2, 2, "ok", ["1", "a\r\nb"]), (4, 1, "ok", ["2", "c"])]}


def test_quoted_newlines_and_unclosed_quote_do_not_add_or_drop_rows(
    spark, tmp_path, store
):
    unquoted_lines = "".join(f"{number},plain\n" for number in range(10, 1000))
    text = f'id,text\n1,"Engine\n2,Gearbox\nfailure"\n3,"never closed\n{unquoted_lines}4,"last"'
    (tmp_path / "statuses.csv").write_text(text)
    actual = collect_sorted_rows(
        load_csv_folder(str(tmp_path), store).drop("file_name")
    )
    assert actual == read_records(text, 2)
    assert collect_sorted_rows(store["statuses"])[:2] == [
        (1, "Engine\n2,Gearbox\nfailure"),
        (4, "last"),
    ]
    assert store["statuses"].count() == 992
    assert collect_sorted_rows(store[REJECTED_LINES]) == [
        ("statuses.csv", 5, '3,"never closed', "broken")
    ]
