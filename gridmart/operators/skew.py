"""Hot key detection and key salting for skewed joins.

By default, adaptive query execution splits a hot key only if that needs no extra shuffle. These
helpers work regardless of the session configuration.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_all

SALTED_ID = "_salted_id"

# Approximate row count at which a key is hot: a second or two of work for one task.
HOT_KEY_ROW_THRESHOLD = 1_000_000

# Expected sample size for a key at the threshold, which estimates its count to about 10%.
_SAMPLED_ROWS = 100

# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8


def find_hot_keys(
    tables: Iterable[DataFrame],
    columns: Sequence[str],
    row_threshold: int = HOT_KEY_ROW_THRESHOLD,
    max_keys: int = 1000,
) -> dict[str, list[int | None]]:
    """Find each column's hot values, including null, by sampling the tables that contain it.

    Only the ``max_keys`` most frequent are collected. This bounds the result, and any other value
    has under ``1 / max_keys`` of the rows for each column. Missing one never affects correctness.
    """
    fraction = min(1.0, _SAMPLED_ROWS / row_threshold)

    def sample_keys(df: DataFrame) -> DataFrame:
        key_columns = [column for column in columns if column in df.columns]
        return (
            df.select(key_columns)
            .sample(fraction, 0)
            .unpivot([], key_columns, "name", "value")
        )

    counts = union_all(map(sample_keys, tables)).groupBy("name", "value").count()
    hot_counts = counts.filter(F.col("count") >= row_threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_keys = defaultdict(list)
    for name, value, _ in hot_counts.take(max_keys):
        hot_keys[name].append(value)
    return dict(hot_keys)


def salt_join_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    id_column: str,
    hot_keys: Sequence[int | None],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALTED_ID`` join key to both sides. Joining on it is equivalent to joining on the id.

    Skewed rows with a hot or null id are salted by a hash of their integer columns, and only the
    hot lookup rows are replicated for every salt. All other rows get salt 0.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = F.col(id_column).isin([value for value in hot_keys if value is not None])
    integer_columns = [
        name for name, dtype in skewed_df.dtypes if dtype in ("int", "bigint")
    ]
    hash_bucket = F.pmod(F.hash(*integer_columns), F.lit(num_salts))
    # Null ids get negative salts so they never match, even against a lookup row with a null id.
    row_salt = (
        F.when(F.isnull(id_column), -1 - hash_bucket)
        .when(is_hot, hash_bucket)
        .otherwise(0)
    )
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn(SALTED_ID, salt)
        return df.withColumn(SALTED_ID, F.struct(id_column, SALTED_ID))

    return with_salt(skewed_df, row_salt), with_salt(lookup_df, lookup_salts)
