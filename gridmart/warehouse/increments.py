"""New-row detection for the history fact tables, and the file layouts that make it efficient.

Every load checks every source row, so it doesn't rely on arrival timestamps.

Results and qualifying are bucketed and sorted by id. Source ids are repartitioned into the same
buckets, so the stored ids can be compared without being shuffled.

Laps, pit stops and standings are partitioned by race key range. New races get the highest keys, so
a load rarely touches an old range. The source's grain columns are checksummed per range. If a
checksum matches that of an earlier load, the range is complete and its stored rows are not read.

In every fact table, rows that reference an unknown member are stored in separate partitions. These
are the only partitions that a repair overwrites.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import flag
from gridmart.operators.changes import diff_rows
from gridmart.operators.groups import null_safe_join
from gridmart.operators.keys import UNKNOWN_KEY
from gridmart.operators.lookups import disable_broadcast_if_large
from gridmart.operators.sequences import (
    BLOCK,
    with_block,
    is_absent_from_bitmap,
    build_sequence_bitmaps,
)
from gridmart.session import materialize
from gridmart.sources.buckets import Buckets
from gridmart.sources.catalog import from_catalog
from gridmart.sources.store import FileLayout, TableStore
from gridmart.tables import Tables
from gridmart.warehouse import history
from gridmart.warehouse.dimensions import (
    CIRCUIT,
    CONSTRUCTOR,
    DRIVER,
    RACE,
    SESSION_TYPE,
    prepare_for_lookups,
)
from gridmart.warehouse.fact_keys import FactKeys

RACE_RANGE = "race_range"
RACES_PER_RANGE = 65_536

# Flags rows whose late-arriving dimension keys are all resolved.
IS_LINKED = "is_linked"
_LATE_ARRIVING_KEYS = (RACE.key, CIRCUIT.key, DRIVER.key, CONSTRUCTOR.key)

# Fact tables whose grain is defined by source ids.
ID_GRAINS = {
    "fact_race_result": [SESSION_TYPE.key, "result_id"],
    "fact_qualifying": ["qualify_id"],
}

# Fact tables whose grain is the race key plus the listed dimension's key and sequence number.
KEYED_GRAINS = {
    "fact_lap_time": (DRIVER, "lap"),
    "fact_pit_stop": (DRIVER, "stop_no"),
    "fact_driver_standing": (DRIVER, "0"),
    "fact_constructor_standing": (CONSTRUCTOR, "0"),
}


def partition_columns(table: str) -> list[str]:
    """Return the partition columns of an append-only fact table."""
    return [RACE_RANGE, IS_LINKED] if table in KEYED_GRAINS else [IS_LINKED]


@dataclass
class IncrementalLoad:
    """Compares a source with a warehouse's fact tables for one load. Load the dimensions first.

    With ``linked_only``, stored rows that reference an unknown member are treated as missing.
    Source checksum tables accumulate in ``checksums`` and must be written only after the new rows.
    """

    source: Tables
    warehouse: TableStore
    audit_key: int
    races_per_range: int = RACES_PER_RANGE
    id_buckets: int | None = None
    linked_only: bool = False
    checksums: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._keys = history.history_keys(prepare_for_lookups(self.warehouse))

    def new_rows(self, table: str) -> DataFrame | None:
        """Build fact rows for source rows whose grain isn't loaded yet. Return None if all are."""
        source_df = history.get_source_rows(self.source, table)
        team_sources = (
            [self.source["results"]] if table in history.TEAM_FROM_RESULTS else []
        )
        lookups = self._keys.spreading(source_df, *team_sources)
        if table in KEYED_GRAINS:
            new_df = self._unstored_by_keys(table, source_df, lookups)
        else:
            new_df = self._unstored_by_ids(table, source_df)
        if new_df is None:
            return None

        cluster_laps_by = [self._race_range(), _is_linked(_LATE_ARRIVING_KEYS)]
        fact_df = history.build_fact_rows(
            table, new_df, self.source, lookups, cluster_laps_by
        )
        partition_exprs = {
            RACE_RANGE: self._race_range(),
            IS_LINKED: _is_linked(fact_df.columns),
        }
        audited_df = fact_df.withColumn("audit_key", F.lit(self.audit_key))
        return audited_df.withColumns(
            {name: partition_exprs[name] for name in partition_columns(table)}
        )

    def layout(self, table: str) -> FileLayout:
        """Return a fact table's file layout, preserving the bucketing from its initial load."""
        spark = self.warehouse.spark
        partition_by = partition_columns(table)
        if table in KEYED_GRAINS:
            return partition_by
        if batches := self.warehouse.batches(table):
            return (
                Buckets.of(spark, f"{self.warehouse.root}/{batches[0]}") or partition_by
            )
        num_buckets = self.id_buckets or spark.sparkContext.defaultParallelism
        return Buckets(ID_GRAINS[table], num_buckets, partition_by)

    def arranged(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition fact rows to match the table's ``layout`` and write fewer files."""
        layout = self.layout(table)
        if isinstance(layout, Buckets):
            return layout.dealt(df)
        # New laps were already rebalanced while packed in blocks.
        return df if table == "fact_lap_time" else df.hint("rebalance", *layout)

    def _race_range(self) -> Column:
        """Return the range partition for a row's race key. The unknown race has its own range."""
        return F.floor(F.col(RACE.key) / self.races_per_range).cast("int")

    def _held(self, existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.filter(f"{IS_LINKED} = 1") if self.linked_only else existing_df
        )

    def _unstored_by_ids(self, table: str, source_df: DataFrame) -> DataFrame | None:
        """Anti-join to find the few new ids, shuffling only source ids, then fetch their rows."""
        if table not in self.warehouse:
            return source_df
        grain = ID_GRAINS[table]
        with from_catalog(self.warehouse, table) as existing_df:
            new_ids = _materialize_if_nonempty(
                source_df.select(grain).join(
                    self._held(existing_df), grain, "left_anti"
                )
            )
        if new_ids is None:
            return None
        return source_df.join(
            disable_broadcast_if_large(new_ids), grain, "left_semi"
        ).select(source_df.columns)

    def _unstored_by_keys(
        self, table: str, source_df: DataFrame, lookups: FactKeys
    ) -> DataFrame | None:
        """Find new rows by comparing sequence number bitmaps, so only new rows are shuffled."""
        dimension, sequence_expr = KEYED_GRAINS[table]
        id_columns = [RACE.id, dimension.id]
        key_columns = [RACE.key, dimension.key]
        keyed_df = lookups.attach(
            build_sequence_bitmaps(source_df, id_columns, sequence_expr), dimension
        )
        source_bitmaps = keyed_df.select(
            *id_columns, *key_columns, BLOCK, F.col("taken").alias("sent")
        )
        blocks = materialize(source_bitmaps.withColumn(RACE_RANGE, self._race_range()))
        affected_ranges = self._touched_ranges(
            table, blocks, F.xxhash64(*key_columns, BLOCK, "sent")
        )
        if table not in self.warehouse:
            return source_df
        existing_df = self.warehouse[table]
        if self.linked_only:
            affected_ranges |= _collect_race_ranges(
                existing_df.filter(f"{IS_LINKED} = 0")
            )
        if not affected_ranges:
            return None

        range_filter = F.col(RACE_RANGE).isin(affected_ranges)
        existing_bitmaps = build_sequence_bitmaps(
            self._held(existing_df).filter(range_filter), key_columns, sequence_expr
        )
        joined_df = (
            disable_broadcast_if_large(blocks)
            .filter(range_filter)
            .join(existing_bitmaps, [*key_columns, BLOCK], "left")
        )
        incomplete_blocks = joined_df.filter("sent & ~coalesce(taken, 0L) <> 0").select(
            *id_columns, BLOCK, "taken"
        )
        if (incomplete_blocks := _materialize_if_nonempty(incomplete_blocks)) is None:
            return None
        # Allow broadcasting lap blocks, since each one avoids shuffling dozens of rows.
        if table != "fact_lap_time":
            incomplete_blocks = disable_broadcast_if_large(incomplete_blocks)
        candidates = null_safe_join(
            with_block(source_df, sequence_expr),
            incomplete_blocks,
            [*id_columns, BLOCK],
            "inner",
        )
        return candidates.filter(is_absent_from_bitmap(sequence_expr)).select(
            *source_df.columns
        )

    def _touched_ranges(
        self, table: str, blocks: DataFrame, block_hash: Column
    ) -> set[int]:
        checksum_table = f"checksums_of_{table}"
        checksum = F.sum(block_hash.cast("decimal(28,0)")).alias("checksum")
        current_df = blocks.groupBy(RACE_RANGE).agg(checksum)
        previous_df = self.warehouse.get(checksum_table)
        changed_ranges = _collect_race_ranges(
            current_df if previous_df is None else diff_rows(current_df, previous_df)
        )
        if changed_ranges or previous_df is None:
            self.checksums[checksum_table] = current_df
        return changed_ranges


def _is_linked(columns: Collection[str]) -> Column:
    return flag(
        " AND ".join(
            f"{key} <> {UNKNOWN_KEY}" for key in _LATE_ARRIVING_KEYS if key in columns
        )
    )


def _collect_race_ranges(df: DataFrame) -> set[int]:
    return {row[RACE_RANGE] for row in df.select(RACE_RANGE).distinct().collect()}


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df`` so Spark knows its size and can broadcast it if small; None if empty."""
    df = materialize(df)
    return None if df.isEmpty() else df
