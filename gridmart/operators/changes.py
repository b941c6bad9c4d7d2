"""Change detection and incremental fact loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import aggregate_for_skew_join
from gridmart.session import materialize
from gridmart.tables import Tables

NEW = "new"
CHANGED = "changed"


def detect_changes(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    retained_columns: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows that have a new key or changed values in ``compare_columns``.

    The comparison is null-safe. Values are compared directly rather than hashed, so a hash
    collision can't mask a change. Adds ``change_type`` (new or changed), the names of the
    ``changed_columns``, and the stored row's ``retained_columns``.
    """
    struct_expr = f"struct({', '.join(compare_columns)})"
    before = stored.selectExpr(*keys, *retained_columns, f"{struct_expr} AS _before")
    diff_exprs = [
        f"IF(_before IS NULL OR {c} <=> _before.{c}, NULL, '{c}')"
        for c in compare_columns
    ]
    changes = incoming.join(before, list(keys), "left").filter(
        f"NOT {struct_expr} <=> _before"
    )
    return changes.selectExpr(
        "* EXCEPT (_before)",
        f"IF(_before IS NULL, '{NEW}', '{CHANGED}') AS change_type",
        f"array_compact(array({', '.join(diff_exprs)})) AS changed_columns",
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables with the same columns."""
    signed = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    net_counts = signed.groupBy(left.columns).agg(F.sum("_sign").alias("_balance"))
    return net_counts.filter("_balance <> 0").drop("_balance")


def compute_group_digests(df: DataFrame, key: str) -> DataFrame:
    """Compute an order-independent ``digest`` of the rows per ``key``, for change detection."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    digest = F.xxhash64(
        F.count("*"), F.bit_xor(row_hash), F.try_sum(F.shiftright(row_hash, 32))
    )
    return df.groupBy(key).agg(digest.alias("digest"))


def find_outdated_tables(
    expected: Tables, stored: Tables, names: Sequence[str]
) -> list[str]:
    """Return the names of tables that are missing from ``stored`` or differ from ``expected``.

    Tables with matching schemas are compared by one digest each, to avoid shuffling their rows.
    """

    def compute_digests(tables: Tables) -> DataFrame:
        tagged = (
            tables[name].withColumn("_table", F.lit(name)) for name in same_schema
        )
        return union_all(compute_group_digests(df, "_table") for df in tagged)

    same_schema = [
        n for n in names if n in stored and stored[n].dtypes == expected[n].dtypes
    ]
    changed = (
        dict(diff_rows(compute_digests(expected), compute_digests(stored)).collect())
        if same_schema
        else {}
    )
    return [name for name in names if name not in same_schema or name in changed]


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame | None, grain: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose grain key is not yet stored, for an idempotent append.

    Incoming rows are not deduplicated. Grain columns must not be null. The stored side is reduced
    to distinct keys, because Spark can't split a skewed key on that side of an anti join.
    """
    if stored is None:
        return incoming
    new_rows = incoming.join(
        aggregate_for_skew_join(stored, grain), list(grain), "left_anti"
    )
    return new_rows.selectExpr(*incoming.columns)


def merge_snapshot(
    stored: DataFrame | None, incoming: DataFrame, grain: Sequence[str], audit_key: int
) -> DataFrame:
    """Upsert incoming rows into an accumulating snapshot with one row per grain key.

    New and changed rows get ``audit_key``. Unchanged rows, and those missing from ``incoming``,
    are preserved. If no row is new or changed, ``stored`` itself is returned, so that the caller
    can skip the write.
    """
    if stored is None:
        return incoming.withColumn("audit_key", F.lit(audit_key))
    value_columns = [name for name in incoming.columns if name not in grain]
    changes = materialize(
        detect_changes(incoming, stored, grain, value_columns).select(*incoming.columns)
    )
    if changes.isEmpty():
        return stored
    unchanged = stored.join(changes, list(grain), "left_anti")
    return unchanged.unionByName(changes.withColumn("audit_key", F.lit(audit_key)))
