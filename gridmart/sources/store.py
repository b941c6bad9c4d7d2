"""A directory of Parquet tables with atomic overwrites and appends.

Plain Parquet can't be overwritten while it is being read, and a failed overwrite loses the table.
So every write goes to a new folder, which becomes visible once its publish marker is written::

    <root>/load=2-9f3c/                      all tables that were replaced together, one marker
    <root>/load=2-9f3c/<table>/batch_no=0    written with the load
    <root>/load=2-9f3c/<table>/batch_no=1    appended later

A table consists of its published batches in the latest published load that contains it. The store
never deletes data; ``obsolete_folders`` lists the folders a retention job can remove. Concurrent
writes to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from gridmart.files import FileSystem
from gridmart.session import concurrently, run_in_parallel, overriding, new_scratch_path
from gridmart.sources.buckets import Buckets
from gridmart.tables import Tables

BATCH_NO = "batch_no"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEMA_FILE = "_schema.json"
_MARKER_FILE = "_PUBLISHED"
_ANY_LOAD = "load=*"
_ANY_BATCH = f"{BATCH_NO}=*"

# Concurrent output writers let a task write a few partitions without sorting its rows first.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

FileLayout = Sequence[str] | Buckets
Partitioning = Mapping[str, FileLayout]


class TableStore(Mapping[str, DataFrame]):
    """A mapping of table names to the Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._schemas: dict[str, StructType] = {}
        self._last_read: dict[str, tuple[list[str], DataFrame]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def __getitem__(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        batches = self._required_batches(table)
        cached_batches, df = self._last_read.get(table, (None, None))
        if cached_batches != batches:
            df = self._read(batches).drop(BATCH_NO)
            self._last_read[table] = batches, df
        return df

    def __contains__(self, table: object) -> bool:
        return bool(self.batches(str(table)))

    def __iter__(self) -> Iterator[str]:
        table_names = {
            batch.split("/")[1]
            for batch in self._files.glob(f"{_ANY_LOAD}/*/{_ANY_BATCH}")
        }
        return (table for table in sorted(table_names) if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def pinned(self) -> TableStore:
        """Return a view that ignores loads published later, for consistent multi-table reads."""
        markers = self._files.glob(f"{_ANY_LOAD}/{_MARKER_FILE}")
        return _StoreSnapshot(self, list(map(_parent_path, markers)))

    def batches(self, table: str) -> list[str]:
        """List the table's current batch folders relative to the root; empty if it is missing."""
        markers = self._files.glob(f"{_ANY_LOAD}/{table}/{_ANY_BATCH}/{_MARKER_FILE}")
        loads = sorted(
            {marker.split("/")[0] for marker in markers},
            key=_parse_folder_number,
            reverse=True,
        )
        latest_load = next(filter(self._counts, loads), None)
        return sorted(
            (_parent_path(m) for m in markers if m.startswith(f"{latest_load}/")),
            key=_parse_folder_number,
        )

    def last_batch_no(self, table: str) -> int:
        """Return the ``batch_no`` of the table's latest published batch."""
        return _parse_folder_number(self._required_batches(table)[-1])

    def with_batch_numbers(self, table: str) -> DataFrame:
        """Return the table with a trailing ``batch_no`` column that increases with each append."""
        return self._read(self._required_batches(table))

    @contextmanager
    def reload(self) -> Iterator[_PendingLoad]:
        """Yield an empty staging store whose tables replace those of the same name on exit.

        Staged tables can be read and validated inside the block. If the block or the publish fails,
        no table is replaced, which preserves referential integrity between tables.
        """
        load = self._new_load()
        yield _PendingLoad(self, [load])
        self._publish(load)

    def replace(self, table: str, df: DataFrame, partition_by: FileLayout = ()) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        with self.reload() as staging:
            staging.create(table, df, partition_by)

    def append(self, table: str, df: DataFrame, partition_by: FileLayout = ()) -> None:
        """Append ``df`` to the table, creating it if needed. Existing files are not rewritten."""
        self._publish(self._write_addition(table, df, partition_by))

    def replace_all(
        self,
        tables: Tables,
        names: Iterable[str] | None = None,
        partition_by: Partitioning | None = None,
    ) -> None:
        """Overwrite the named ``tables`` (default: all) concurrently in one atomic ``reload``."""
        with self.reload() as staging:
            run_in_parallel(
                self.spark,
                lambda name: staging.create(
                    name, tables[name], (partition_by or {}).get(name, ())
                ),
                tables if names is None else names,
            )

    def append_all(
        self,
        tables: Mapping[str, DataFrame | None],
        partition_by: Partitioning | None = None,
    ) -> None:
        """Append each DataFrame in ``tables`` to the table of that name, skipping None values.

        Tables are written concurrently but published sequentially, in order. If one fails, the
        earlier appends stay published, while that append and all later ones are not published.
        """

        def stage_append(table: str) -> str | None:
            if (df := tables[table]) is None:
                return None
            return self._write_addition(table, df, (partition_by or {}).get(table, ()))

        with concurrently(self.spark, stage_append, tables) as futures:
            for future in futures:
                if folder := future.result():
                    self._publish(folder)

    def obsolete_folders(self) -> list[str]:
        """List the paths of replaced and unpublished batches. Do not call during a write."""
        active_batches = {batch for table in self for batch in self.batches(table)}
        all_batches = self._files.glob(f"{_ANY_LOAD}/*/{_ANY_BATCH}")
        return [
            f"{self.root}/{batch}"
            for batch in all_batches
            if batch not in active_batches
        ]

    def _counts(self, load: str) -> bool:
        return self._files.exists(f"{load}/{_MARKER_FILE}")

    def _required_batches(self, table: str) -> list[str]:
        batches = self.batches(table)
        if not batches:
            raise KeyError(f"no table {table} in {self.root}")
        return batches

    def _next_folder(self, prefix: str) -> str:
        existing_folders = self._files.glob(f"{prefix}=*")
        return f"{prefix}={max(map(_parse_folder_number, existing_folders), default=0) + 1}"

    def _new_load(self) -> str:
        """Generate a load name, with a random suffix as concurrent writers may share a number."""
        return f"{self._next_folder('load')}-{uuid.uuid4().hex[:8]}"

    def _schema(self, folder: str) -> StructType:
        if folder not in self._schemas:
            schema_json = self._files.read_text(f"{folder}/{_SCHEMA_FILE}")
            self._schemas[folder] = StructType.fromJson(json.loads(schema_json))
        return self._schemas[folder]

    def _read(self, batches: list[str]) -> DataFrame:
        folder = _parent_path(batches[0])
        schema = StructType(
            [*self._schema(folder), StructField(BATCH_NO, IntegerType())]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{folder}"
        )
        df = reader.parquet(*(f"{self.root}/{batch}" for batch in batches))
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _write_addition(
        self, table: str, df: DataFrame, partition_by: FileLayout
    ) -> str:
        """Stage an append to the table and return the folder to publish."""
        batches = self.batches(table)
        if not batches:
            load = self._new_load()
            _PendingLoad(self, [load]).create(table, df, partition_by)
            return load
        folder = _parent_path(batches[0])
        expected_schema = self._schema(folder).simpleString()
        actual_schema = df.schema.simpleString()
        if actual_schema != expected_schema:
            raise ValueError(
                f"cannot append {actual_schema} to {table}, which is {expected_schema}"
            )
        return self._write(df, self._next_folder(f"{folder}/{BATCH_NO}"), partition_by)

    def _write(self, df: DataFrame, batch: str, partition_by: FileLayout) -> str:
        if isinstance(partition_by, Buckets):
            partition_by.write(df, f"{self.root}/{batch}")
        elif partition_by:
            with overriding(self.spark, _UNSORTED_WRITES):
                df.write.parquet(f"{self.root}/{batch}", partitionBy=list(partition_by))
        else:
            df.write.parquet(f"{self.root}/{batch}")
        return batch

    def _publish(self, folder: str) -> None:
        self._files.write_text(f"{folder}/{_MARKER_FILE}", "")


class _StoreSnapshot(TableStore):
    """A view of a store restricted to the given loads, whether or not they are published."""

    def __init__(self, store: TableStore, loads: list[str]) -> None:
        super().__init__(store.spark, store.root)
        self._schemas = store._schemas
        self._loads = loads

    def _counts(self, load: str) -> bool:
        return load in self._loads


class _PendingLoad(_StoreSnapshot):
    """A staging store for an unpublished load. Tables replaced in it become part of that load."""

    @contextmanager
    def reload(self) -> Iterator[_PendingLoad]:
        yield self

    def create(self, table: str, df: DataFrame, partition_by: FileLayout) -> None:
        folder = self._declare(table, df)
        self._publish(self._write(df, f"{folder}/{BATCH_NO}=0", partition_by))

    def sort_out(self, table: str, df: DataFrame, reason_column: str) -> DataFrame:
        """Create the table from the valid rows and return the rejected rows.

        A row is valid if ``reason_column``, a string column omitted from the table, is null. The
        same write stores the rejected rows in a batch that is never published.
        """
        folder = self._declare(table, df.drop(reason_column))
        valid_batch = f"{folder}/{BATCH_NO}=0"
        rejected_batch = f"{folder}/{BATCH_NO}=1"
        self._write(df, rejected_batch, [reason_column])
        if self._files.exists(
            valid_partition := f"{rejected_batch}/{reason_column}={NULL_PARTITION}"
        ):
            self._files.move(valid_partition, valid_batch)
        self._publish(valid_batch)
        return self.spark.read.schema(df.schema).parquet(
            f"{self.root}/{rejected_batch}"
        )

    def _declare(self, table: str, df: DataFrame) -> str:
        if BATCH_NO in df.columns:
            raise ValueError(
                f"{table} can't be stored with a column {BATCH_NO} of its own"
            )
        folder = f"{self._loads[0]}/{table}"
        self._files.write_text(f"{folder}/{_SCHEMA_FILE}", df.schema.json())
        self._schemas[folder] = df.schema
        return folder


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])
