"""Joins between facts and dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.keys import UNKNOWN_KEY
from gridmart.operators.skew import SALTED_ID, salt_join_keys

# Row limit for broadcast joins: a few megabytes of ids and keys.
BROADCAST_ROWS = 100_000


class OnMiss(Enum):
    """How to handle a fact row whose id is null or missing from the dimension."""

    DROP_ROW = auto()
    NULL_KEY = auto()
    UNKNOWN_MEMBER = auto()

    @property
    def join_type(self) -> str:
        return "inner" if self is OnMiss.DROP_ROW else "left"


def coalesce_to_unknown(key: Column | str) -> Column:
    """Replace a null key with the unknown member's key."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a stored table with more than ``BROADCAST_ROWS`` rows.

    Spark estimates from the compressed size of the selected columns, so millions of ids and keys
    can look small enough to broadcast. Every join in a job would then resend them via the driver.
    """
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df


def star_join(fact: DataFrame, dimensions: Sequence[DataFrame]) -> DataFrame:
    """Inner-join a fact table to each dimension on that dimension's first column."""
    for dim_df in dimensions:
        fact = fact.join(dim_df, dim_df.columns[0])
    return fact


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    id_column: str,
    day: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` from the version valid on each row's ``day``. Both bounds are inclusive.

    This is an equi-join on the id, so a row is compared only with its own member's versions.
    """
    periods = versions.filter("effective_date <= expiration_date").selectExpr(
        f"{id_column} AS _member",
        "effective_date AS _from",
        "expiration_date AS _to",
        *columns,
    )
    join_condition = F.expr(
        f"{id_column} = _member AND {day} >= _from AND {day} <= _to"
    )
    return rows.join(periods, join_condition, how).drop("_member", "_from", "_to")


def point_in_time_join_by_day(
    rows: DataFrame,
    versions: DataFrame,
    id_column: str,
    day: str,
    columns: Sequence[str],
) -> DataFrame:
    """Run a left ``point_in_time_join`` optimized for members with many rows and many versions.

    Versions are looked up once per member and day, so the number of days limits the lookups per
    member. The rows are then joined on member and day, which spreads a hot key across tasks.
    """
    member_days = rows.select(id_column, day).distinct()
    daily_versions = point_in_time_join(
        member_days, versions, id_column, day, columns, "inner"
    )
    return rows.join(daily_versions, [id_column, day], "left")


def look_up_key(
    rows: DataFrame,
    dim_df: DataFrame,
    id_column: str,
    surrogate_keys: Sequence[str],
    on_miss: OnMiss,
    attributes: Sequence[str] = (),
    as_of_column: str | None = None,
    hot: Sequence[int | None] = (),
) -> DataFrame:
    """Add ``surrogate_keys`` and ``attributes`` from each row's matching dimension member.

    For a versioned dimension, ``as_of_column`` is the date column that selects the version. The
    ``hot`` ids are salted to spread their rows across tasks.
    """
    columns = [*surrogate_keys, *attributes]
    join_key = id_column
    if hot:
        (rows, dim_df), join_key = (
            salt_join_keys(rows, dim_df, id_column, hot),
            SALTED_ID,
        )
    if as_of_column:
        joined = point_in_time_join(
            rows, dim_df, join_key, as_of_column, columns, on_miss.join_type
        )
    else:
        joined = rows.join(
            dim_df.selectExpr(join_key, *columns), join_key, on_miss.join_type
        )
    if hot:
        joined = joined.drop(SALTED_ID)
    if on_miss is OnMiss.UNKNOWN_MEMBER:
        return joined.fillna(UNKNOWN_KEY, subset=list(surrogate_keys))
    return joined
