"""Tests for TableStore, CSV export and the shared scratch folder."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gridmart.files import BACKUP_SUFFIX, FileSystem
from gridmart.session import (
    SHARED_FOLDER_SETTING,
    run_in_parallel,
    materialize,
    get_shared_folder,
)
from gridmart.sources.export import export_csv
from gridmart.sources.store import TableStore
from gridmart.tables import create_small_df
from tests.comparison import collect_sorted_rows


def ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


def make_partially_failing_df(spark):
    """Return a DataFrame where some tasks write their partitions before another task fails."""
    df = spark.range(0, 100, numPartitions=4)
    return df.selectExpr("IF(id = 99, raise_error('no'), id) AS id")


def test_table_can_be_replaced_from_its_own_data(spark, store):
    store.replace("t", spark.range(2))
    previous_df = store["t"]
    store.replace("t", previous_df.selectExpr("id + 10 AS id"))
    assert (ids(previous_df), ids(store["t"])) == ([0, 1], [10, 11])
    (obsolete_folder,) = store.obsolete_folders()
    assert all(obsolete_folder in file for file in previous_df.inputFiles())


def test_appends_are_visible_to_new_reader_without_rewriting_files(spark, store):
    store.append("t", spark.range(1))
    initial_files = set(store["t"].inputFiles())
    for start in range(1, 12):
        store.append("t", spark.range(start, start + 1, numPartitions=1))
    reopened = TableStore(spark, store.root)
    assert collect_sorted_rows(reopened.with_batch_numbers("t")) == [
        (n, n) for n in range(12)
    ]
    assert initial_files < set(reopened["t"].inputFiles())


def test_empty_store_has_no_tables(spark, store):
    assert (list(store), "t" in store, store.get("t")) == ([], False, None)


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        store.append("t", spark.range(1).selectExpr("INT(id) AS id"))


@pytest.mark.parametrize("write", [TableStore.replace, TableStore.append])
def test_failed_write_is_not_visible(spark, store, write):
    store.replace("t", spark.range(1))
    with pytest.raises(PySparkException):
        write(store, "t", make_partially_failing_df(spark))
    store.append("t", spark.range(1, 2))
    assert ids(store["t"]) == [0, 1]


def test_replace_all_is_atomic(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(PySparkException):
        store.replace_all({"a": spark.range(5), "b": make_partially_failing_df(spark)})
    assert (list(store), ids(store["a"])) == (["a"], [0])


def test_reload_failure_at_any_step_preserves_previous_snapshot(
    spark, store, monkeypatch
):
    original_write_text = FileSystem.write_text
    steps_left = [100]

    def failing_write_text(fs, path, text):
        steps_left[0] -= 1
        if steps_left[0] < 0:
            raise OSError("power cut")
        original_write_text(fs, path, text)

    def read_committed_ids():
        reader = TableStore(spark, store.root)
        return ids(reader["dimension"]), ids(reader["fact"])

    monkeypatch.setattr(FileSystem, "write_text", failing_write_text)
    store.replace_all(dict.fromkeys(["dimension", "fact"], spark.range(1)))
    new_tables = dict.fromkeys(["dimension", "fact"], spark.range(1, 2))
    n_steps = 100 - steps_left[0]
    for steps_left[0] in range(n_steps):
        with pytest.raises(OSError, match="power cut"):
            store.replace_all(new_tables)
        assert read_committed_ids() == ([0], [0])

    steps_left[0], pinned_reader = n_steps, store.pinned()
    store.replace_all(new_tables)
    assert (read_committed_ids(), ids(pinned_reader["fact"])) == (([1], [1]), [0])


def test_append_all_commits_in_order_until_first_failure(spark, store):
    with pytest.raises(PySparkException):
        store.append_all(
            {
                "a": spark.range(1),
                "b": make_partially_failing_df(spark),
                "c": spark.range(1),
            }
        )
    assert list(store) == ["a"]


@pytest.mark.parametrize("rows", [[], [(None, "x"), (2020, None)]])
def test_partitioned_tables_preserve_schema_and_nulls(spark, tmp_path, rows):
    input_df = create_small_df(spark, rows, "season int, name string")
    TableStore(spark, str(tmp_path / "a b")).replace(
        "t", input_df, partition_by=["season"]
    )
    stored_df = TableStore(spark, str(tmp_path / "a b"))["t"]
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (input_df.dtypes, rows)


def test_csv_export_round_trips_with_spark_and_python_readers(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "Zoë Ł",
        "back\\slash\\",
        "\\N",
        "two\nlines",
    ]
    df = create_small_df(spark, enumerate(texts), "id int, text string").coalesce(1)
    export = export_csv(spark, {"t": df}, str(tmp_path))
    assert collect_sorted_rows(export["t"]) == list(enumerate(texts))

    (csv_path,) = Path(tmp_path).rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


def test_external_reader_sees_only_last_complete_export(spark, tmp_path):
    for size in (3, 2):
        export_csv(
            spark, {"a": spark.range(size), "b": spark.range(size)}, str(tmp_path)
        )
    with pytest.raises(PySparkException):
        export_csv(
            spark,
            {"a": spark.range(9), "b": make_partially_failing_df(spark)},
            str(tmp_path),
        )
    assert ids(spark.read.csv(f"{tmp_path}/a", header=True)) == ["0", "1"]
    (backup_folder,) = (tmp_path / BACKUP_SUFFIX).iterdir()
    assert ids(spark.read.csv(f"{backup_folder}/a", header=True)) == ["0", "1", "2"]


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert folder == spark.conf.get(SHARED_FOLDER_SETTING, folder).rstrip("/")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0])
