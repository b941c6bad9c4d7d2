"""Partitioned Parquet tables where a micro-batch lists, reads and compacts only its partitions.

Data is stored in ``part=<p>/generation=<g>/write=<n>``. Compacting a partition writes a new
generation, which becomes visible once marked complete, so files never change during a read.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import operator
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.files import FileSystem
from gridmart.session import run_in_parallel
from gridmart.tables import MissingTableError, create_small_df

PART, WRITE = "part", "write"

# Maximum number of ranges used to cover a batch's ids. With fewer ids, each gets its own range.
ID_RANGES = 32

# The partitioning of existing tables depends on these two values.
_ID_BUCKETS = 4096
_IDS_PER_RUN = 16_384

_COLUMNS_FILE = "_columns"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class ScanBounds:
    """Bounds that limit a scan to the stored rows that may be relevant to a batch.

    ``parts`` lists the partitions to read. ``around`` is a predicate that is pushed down to skip
    data using Parquet statistics.
    """

    parts: Collection[int]
    around: Column


def compute_scan_bounds(df: DataFrame, id_column: str) -> ScanBounds:
    """Compute the ``part`` values of ``df`` and a few ranges that cover all its ids."""
    ids = df.select(id_column, PART).distinct().repartitionByRange(ID_RANGES, id_column)
    agg_exprs = F.min(id_column), F.max(id_column), F.collect_set(PART)
    ranges = ids.groupBy(F.spark_partition_id()).agg(*agg_exprs).collect()
    range_filters = (
        F.col(id_column).between(low, high)
        for _, low, high, _ in ranges
        if low is not None
    )
    partitions = {
        partition for *_, range_partitions in ranges for partition in range_partitions
    }
    return ScanBounds(
        partitions, reduce(operator.or_, range_filters, F.isnull(id_column))
    )


def id_bucket(id_column: str, run: int = _IDS_PER_RUN) -> Column:
    """Map each range of ``run`` consecutive ids to one of a fixed number of buckets."""
    return F.expr(f"int(pmod(coalesce({id_column}, 0) div {run}, {_ID_BUCKETS}))")


class PartitionedTable:
    """A table partitioned by an integer ``part`` column, with each file sorted by ``key``.

    A partition is compacted when it has been written to more than ``compact_after`` times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_after: int = 64,
    ) -> None:
        self.key = key
        self._spark = spark
        self._folder = folder
        self._compact_after = compact_after
        self._files = FileSystem(spark, folder)

    def exists(self) -> bool:
        return self._files.exists(_COLUMNS_FILE)

    def rows(self, bounds: ScanBounds | None = None) -> DataFrame:
        """Return a snapshot, optionally limited to ``bounds``, that later writes don't affect."""
        return self._written(bounds).drop(WRITE)

    def append(self, df: DataFrame) -> None:
        """Append ``df``. This is not atomic: a failure may leave only some partitions updated.

        Rows are written to a staging folder and then moved into place. Spark's append mode would
        also commit task files left behind by a killed attempt, duplicating their rows.
        """
        staging_folder = f"_staged/{uuid.uuid4().hex}"
        clustered = df.hint("rebalance", PART).sortWithinPartitions(PART, *self.key)
        clustered.write.parquet(f"{self._folder}/{staging_folder}", partitionBy=PART)
        if not self.exists():
            self._files.write_text(
                f"{staging_folder}/{_COLUMNS_FILE}", df.schema.toNullable().toDDL()
            )
            self._files.move(f"{staging_folder}/{_COLUMNS_FILE}", _COLUMNS_FILE)

        partitions = [
            _parse_partition_values(folder)[0]
            for folder in self._files.glob(f"{staging_folder}/{PART}=*")
        ]
        generations = self._generations(partitions)
        partitions_to_compact = []
        for partition in partitions:
            target = self._next(
                f"{_generation_path(partition, generations.get(partition, 0))}/{WRITE}"
            )
            self._files.move(f"{staging_folder}/{PART}={partition}", target)
            if _parse_partition_values(target)[-1] >= self._compact_after:
                partitions_to_compact.append(partition)
        self._files.remove_folder(staging_folder)
        run_in_parallel(self._spark, self._compact, partitions_to_compact)

    def obsolete_folders(self) -> list[str]:
        """List superseded generations and incomplete writes. Do not call during a write."""
        active_folders = {
            _generation_path(*entry) for entry in self._generations().items()
        }
        all_folders = self._files.glob(_generation_path("*", "*")) + self._files.glob(
            "_staged/*"
        )
        return [
            f"{self._folder}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _written(self, bounds: ScanBounds | None) -> DataFrame:
        """Read the stored rows with their ``write`` number, which increases within a partition."""
        if not self.exists():
            raise MissingTableError(f"nothing has been written to {self._folder}")
        schema = f"{self._files.read_text(_COLUMNS_FILE)}, {WRITE} int"
        generations = self._generations(bounds.parts if bounds else None)
        if not generations:
            return create_small_df(self._spark, [], schema)
        paths = (
            f"{self._folder}/{_generation_path(*entry)}"
            for entry in generations.items()
        )
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        df = reader.parquet(*paths).drop("generation")
        return df.filter(bounds.around) if bounds else df

    def _generations(self, partitions: Collection[int] | None = None) -> dict[int, int]:
        """Map the existing ``partitions`` (default: all) to their latest complete generation."""
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        patterns = (
            _generation_path(partition_glob, 0),
            f"{_generation_path(partition_glob, '*')}/{_COMPLETE}",
        )
        return dict(
            sorted(
                _parse_partition_values(path)
                for pattern in patterns
                for path in self._files.glob(pattern)
            )
        )

    def _compact(self, partition: int) -> None:
        df = (
            self.rows(ScanBounds([partition], F.lit(True)))
            .drop(PART)
            .orderBy(*self.key)
        )
        generation = self._next(f"{PART}={partition}/generation")
        df.write.parquet(f"{self._folder}/{generation}/{WRITE}=0")
        self._files.write_text(f"{generation}/{_COMPLETE}", "")

    def _next(self, prefix: str) -> str:
        existing_numbers = (
            _parse_partition_values(folder)[-1]
            for folder in self._files.glob(f"{prefix}=*")
        )
        return f"{prefix}={max(existing_numbers, default=-1) + 1}"


def _generation_path(partition: int | str, generation: int | str) -> str:
    return f"{PART}={partition}/generation={generation}"


def _parse_partition_values(path: str) -> tuple[int, ...]:
    return tuple(map(int, re.findall(r"=(-?\d+)", path)))
