"""Helpers for materializing intermediate tables and for skew-safe joins, numbering and tiling."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Sequence
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.expressions import int_div
from gridmart.session import materialize, overriding

Model = TypeVar("Model")

_STORAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are not needed for recomputation once the downstream table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_SUFFIX = uuid.uuid4().hex[:8]


def private(name: str) -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"{name}_{_SUFFIX}"


def broadcast(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a bounded-size model to the workers, including its class definition."""
    pickled = cloudpickle.dumps(model)

    class PickledModel:
        def __reduce__(self) -> tuple:
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(PickledModel())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(F.inline(F.array().cast(f"array<struct<{schema}>>")))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in shared storage and clean up its shuffle files."""
    with overriding(df.sparkSession, _STORAGE_SETTINGS):
        return materialize(df)


def materialize_with_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique bigint ID column and materialize it so IDs are stable across task retries."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def attach(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` on a possibly skewed key; its columns replace same-named ones in ``df``.

    Rows are salted by a hash of the ``salt_by`` column. Each lookup row is replicated only for the
    salts that occur with its key, so rare keys add no overhead.
    """
    salt_col = private("salt")
    lookup_cols = [name for name in lookup_df.columns if name != join_key]
    salted_df = df.withColumn(
        salt_col, _hash_bucket(salt_by, _get_shuffle_partitions(df))
    ).drop(*lookup_cols)
    salted_lookup_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, salt_col], how).drop(salt_col)


def add_group_row_numbers(
    df: DataFrame, group_col: str, id_cols: Sequence[Column | str], name: str
) -> DataFrame:
    """Add zero-based row numbers per non-null ``group_col``, ordered by a hash of ``id_cols``.

    Each group is bucketed by the leading bits of the hash. Buckets are numbered independently and
    offset by the total size of the preceding buckets, so no task processes a whole group. Rows with
    equal ``id_cols`` get consecutive numbers.
    """
    bucket_col = private("lane")
    offset_col = private("shift")
    sort_key = F.xxhash64(*id_cols)
    bucket_bits = _get_shuffle_partitions(df).bit_length()
    bucketed_df = df.withColumn(bucket_col, F.shiftright(sort_key, 64 - bucket_bits))
    sizes_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.count("*").alias(offset_col)
    )
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets_df = sizes_df.withColumn(offset_col, running_total - F.col(offset_col))
    local_index = (
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(sort_key, *id_cols)
        )
        - 1
    )
    numbered_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        name, F.col(offset_col) + local_index
    )
    return numbered_df.drop(bucket_col, offset_col)


def split_into_tiles(members_df: DataFrame, capacity: int) -> DataFrame:
    """Split each cell's probe-target comparisons into tiles of bounded size.

    ``members_df`` has the columns ``cell``, ``node``, ``load``, ``is_probe`` and ``is_target``.
    Probes and targets are each hashed into buckets with a total load of about ``capacity``. Each
    member is replicated once per ``tile`` that needs it, with its role flags set for that tile, so
    every probe-target pair in a cell occurs in exactly one tile.
    """

    def count_buckets(role_col: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(role_col), F.col("load"))) / capacity)

    grid_sizes_df = members_df.groupBy("cell").agg(
        count_buckets("is_probe").alias("height"),
        count_buckets("is_target").alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    grid_row = _hash_bucket("node", height)
    grid_column = _hash_bucket("node", width)
    row_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_tiles = F.sequence(grid_column, height * width - 1, width)
    member_tiles = F.array_union(
        F.when(F.col("is_probe"), row_tiles).otherwise(F.array()),
        F.when(F.col("is_target"), column_tiles).otherwise(F.array()),
    )
    role_flags = {
        "is_probe": F.col("is_probe") & (int_div(tile, width) == grid_row),
        "is_target": F.col("is_target") & (tile % width == grid_column),
    }
    joined_df = attach(members_df, grid_sizes_df.dropna(), "cell", "node")
    tiled_df = joined_df.withColumn("tile", F.explode(member_tiles)).withColumns(
        role_flags
    )
    return tiled_df.drop("height", "width", "load")


def _hash_bucket(column: str, n_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
