"""Bucketed, sorted Parquet tables that can be joined on the bucket columns without a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from gridmart.files import FileSystem

# The catalog may not persist across sessions, so the bucket spec is stored with the data files.
_METADATA_FILE = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """Bucket spec: ``count`` hash buckets on ``columns`` in each ``partition_by`` partition."""

    columns: Sequence[str]
    count: int
    partition_by: Sequence[str] = ()

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Buckets | None:
        """Load a folder's bucket spec, or return ``None`` if it is not bucketed."""
        fs = FileSystem(spark, folder)
        return (
            cls(**json.loads(fs.read_text(_METADATA_FILE)))
            if fs.exists(_METADATA_FILE)
            else None
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, so tasks don't each write a file for every bucket."""
        return rows.repartition(self.count, *self.columns)

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write the rows to a new folder as bucketed Parquet, along with the bucket spec."""
        writer = rows.write.bucketBy(self.count, *self.columns).sortBy(*self.columns)
        with passing_table(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=list(self.partition_by), path=folder
            )
        FileSystem(rows.sparkSession, folder).write_text(
            _METADATA_FILE, json.dumps(asdict(self))
        )

    def clause(self) -> str:
        """Return the bucketing clause for a CREATE TABLE statement."""
        columns = ", ".join(self.columns)
        return (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count} BUCKETS"
        )


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table and drop the table on exit."""
    table_name = f"default.gridmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
