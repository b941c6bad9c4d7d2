"""Register stored tables in the session catalog for SQL access.

Each table is exposed as a view in the warehouse database, backed by an external Parquet table in
``<database>_files`` whose partitions are exactly the folders of the published load. With a shared
metastore, the views are visible to all of its clients; otherwise they last only for this session.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gridmart.files import FileSystem
from gridmart.session import run_in_parallel
from gridmart.sources.buckets import Buckets, passing_table
from gridmart.sources.partitions import list_partition_folders
from gridmart.sources.store import BATCH_NO, NULL_PARTITION, TableStore
from gridmart.tables import Tables

_current_database_lock = threading.Lock()


def publish_names(warehouse: TableStore, database: str) -> list[str]:
    """Point each ``<database>.<table>`` view at the published load and return the table names.

    Call this after every load. A rejected or failed load publishes nothing, so no view changes.
    All external tables are created before any view is updated. If a view update fails, the earlier
    updates are rolled back so that all views stay on the same load.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = warehouse.spark
    snapshot = warehouse.pinned()
    backing_db = f"{database}_files"
    if not (tables := list(snapshot)):
        raise ValueError(f"nothing is published in {warehouse.root}")
    for name in (database, backing_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")

    def create_backing_table(table: str) -> str:
        folders = list_partition_folders(snapshot, table)
        fingerprint = hashlib.sha256(
            "\n".join([snapshot.root, *folders]).encode()
        ).hexdigest()[:16]
        _declare(snapshot, table, folders, f"{backing_db}.{table}_{fingerprint}")
        return f"{table}_{fingerprint}"

    backing_tables = run_in_parallel(spark, create_backing_table, tables)
    with ExitStack() as rollback:
        for table, backing_table in zip(tables, backing_tables):
            columns = ", ".join(f"`{column}`" for column in snapshot[table].columns)
            query = f"SELECT {columns} FROM {backing_db}.{backing_table}"
            rollback.callback(
                spark.sql, _replace_view(spark, f"{database}.{table}", query)
            )
        rollback.pop_all()

    # Drop stale backing tables. They are external, so their data files are not deleted.
    for _, name, _ in spark.sql(f"SHOW TABLES IN {backing_db}").collect():
        if name not in backing_tables and re.fullmatch(
            f"({'|'.join(tables)})_[0-9a-f]{{16}}", name
        ):
            spark.sql(f"DROP TABLE {backing_db}.{name}")
    return tables


def run_sql(
    spark: SparkSession, database: str, sql: str, temp_views: Tables | None = None
) -> DataFrame:
    """Run a query with ``database`` as the current database. Use the result before the next load.

    ``temp_views`` are registered for this query only and shadow tables with the same name.
    """
    with _current_database_lock, ExitStack() as cleanup:
        cleanup.callback(
            spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
        )
        spark.catalog.setCurrentDatabase(database)
        for name, df in (temp_views or {}).items():
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(sql)


def query_warehouse(
    warehouse: TableStore, sql: str, database: str = "gridmart"
) -> DataFrame:
    """Run a SQL query against the latest load of a stored warehouse."""
    publish_names(warehouse, database)
    return run_sql(warehouse.spark, database, sql)


@contextmanager
def from_catalog(store: TableStore, table: str) -> Iterator[DataFrame]:
    """Yield the table through a temporary catalog entry, which Spark needs to use its bucketing."""
    with passing_table(store.spark) as qualified_name:
        _declare(store, table, list_partition_folders(store, table), qualified_name)
        yield store.spark.table(qualified_name)


def _replace_view(spark: SparkSession, view: str, query: str) -> str:
    """Create or alter the view to use ``query``, and return the rollback statement."""
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {view} AS {query}")
        return f"DROP VIEW {view}"
    ((description,),) = spark.sql(f"DESCRIBE EXTENDED {view} AS JSON").collect()
    spark.sql(f"ALTER VIEW {view} AS {query}")
    return f"ALTER VIEW {view} AS {json.loads(description)['view_text']}"


def _declare(
    store: TableStore, table: str, folders: list[str], qualified_name: str
) -> None:
    """Create an external table over the partition folders. Every step is idempotent."""
    spark = store.spark
    root = FileSystem(store.spark, store.root).qualified_root()
    first_batch = store.batches(table)[0]
    bucket_spec = Buckets.of(spark, f"{store.root}/{first_batch}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} "
        f"({store[table].schema.toNullable().toDDL()}, {BATCH_NO} int) USING parquet "
        f"PARTITIONED BY ({', '.join(_partition_values(folders[0]))}) "
        f"{bucket_spec.clause() if bucket_spec else ''} "
        f"LOCATION {_sql_string_literal(root + '/' + first_batch.rpartition('/')[0])}"
    )

    def build_partition_clause(folder: str) -> str:
        values = ", ".join(
            f"{column} = {v}" for column, v in _partition_values(folder).items()
        )
        return (
            f"PARTITION ({values}) LOCATION {_sql_string_literal(root + '/' + folder)}"
        )

    spark.sql(
        f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, folders))}"
    )
    # Without size statistics, Spark would treat even the smallest dimension as a large table.
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS NOSCAN")


def _partition_values(folder: str) -> dict[str, str]:
    """Parse a partition path into a mapping of column names to SQL literals."""
    _, _, *segments = folder.split("/")
    pairs = (segment.split("=", 1) for segment in segments)
    return {
        name: "NULL" if v == NULL_PARTITION else _sql_string_literal(unquote(v))
        for name, v in pairs
    }


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
