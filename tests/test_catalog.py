"""Tests for registering stored tables in the Spark catalog."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException

from gridmart.sources.catalog import publish_names, query_warehouse, run_sql
from gridmart.sources.store import TableStore
from gridmart.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.plans import physical_plan, count_scanned_rows


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_catalog_returns_each_row_once_after_reload_rollback_and_append(
    spark, store, database
):
    def publish_and_read_ids():
        publish_names(store, database)
        reader_session = spark.newSession()
        return [
            [
                n
                for (n,) in collect_sorted_rows(
                    reader_session.table(f"{database}.{table}")
                )
            ]
            for table in "ab"
        ]

    for start_id in (0, 10, 20):
        store.replace_all(
            {
                "a": spark.range(start_id, start_id + 2),
                "b": spark.range(start_id, start_id + 1),
            }
        )
        assert publish_and_read_ids() == [[start_id, start_id + 1], [start_id]]

    with pytest.raises(OSError), store.reload() as staging_store:
        staging_store.replace_all(
            {"a": spark.range(99, 100), "b": spark.range(99, 100)}
        )
        raise OSError("refused, for the test")
    assert publish_and_read_ids() == [[20, 21], [20]]

    store.append("b", spark.range(30, 31))
    spark.range(99, 100).write.parquet(f"{store.root}/{store.batches('b')[0][:-1]}7")
    assert publish_and_read_ids() == [[20, 21], [20, 30]]
    assert spark.sql(f"SHOW TABLES IN {database}_files").count() == 2


def test_name_conflict_leaves_all_tables_on_previous_load(spark, store, database):
    store.replace("a", spark.range(1))
    publish_names(store, database)
    spark.range(5, 6).write.saveAsTable(f"{database}.taken")

    store.replace_all(dict.fromkeys(["a", "new", "taken"], spark.range(10, 11)))
    with pytest.raises(AnalysisException):
        publish_names(store, database)
    assert collect_sorted_rows(
        run_sql(spark, database, "TABLE a UNION ALL TABLE taken")
    ) == [(0,), (5,)]
    assert not spark.catalog.tableExists(f"{database}.new")


def test_partition_columns_preserve_values_and_types_and_support_pruning(
    spark, tmp_path, database
):
    store = TableStore(spark, f"{tmp_path}/it's here")
    rows = [
        (1, 2020, "007"),
        (2, None, "it's a/b = 100%"),
        (3, 2021, None),
        (4, -1, "007"),
    ]
    df = create_small_df(spark, rows, "id bigint, season int, label string")
    partition_columns = dict.fromkeys(["full", "empty"], ["label", "season"])
    store.replace_all(
        {"full": df, "empty": df.limit(0)}, partition_by=partition_columns
    )

    union_df = query_warehouse(store, "TABLE full UNION ALL TABLE empty", database)
    assert (union_df.dtypes, collect_sorted_rows(union_df)) == (df.dtypes, rows)
    assert (
        count_scanned_rows(
            run_sql(spark, database, "SELECT id FROM full WHERE season = 2021")
        )
        == 1
    )
    assert "Broadcast" in physical_plan(
        run_sql(spark, database, "FROM full JOIN empty USING (id)")
    )
    assert spark.catalog.currentDatabase() == "default"


def test_rejects_empty_store_and_invalid_database_name(store, database):
    with pytest.raises(ValueError, match="nothing is published"):
        publish_names(store, database)
    with pytest.raises(ValueError, match="plain database name"):
        publish_names(store, "racing; --")
