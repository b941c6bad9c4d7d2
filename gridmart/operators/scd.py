"""Slowly changing dimensions: merge a source extract into the target table.

Each merge takes the target dimension (None before the first load) and a source with one row per
id, and returns the updated dimension. Members missing from the source are retained. Surrogate keys
never change, and new rows are assigned keys above the current maximum.

The changed rows are materialized once and reused by the rest of the merge; in a steady state there
are few of them. If there are none, the merge returns the ``target`` object itself, so that the
caller can skip the write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import date_literal, timestamp_literal
from gridmart.operators.changes import CHANGED, NEW, detect_changes
from gridmart.operators.keys import UNKNOWN_KEY, UNKNOWN_LABEL, Dimension
from gridmart.operators.lookups import disable_broadcast_if_large
from gridmart.operators.versions import (
    CURRENT,
    EXPIRED,
    as_first_versions,
    build_validity_columns,
)
from gridmart.session import materialize


def merge_scd1(
    target: DataFrame | None,
    source: DataFrame,
    dimension: Dimension,
    load_time: datetime,
) -> DataFrame:
    """Apply a Type 1 upsert: insert new ids and overwrite changed rows, setting ``updated_at``."""
    if target is None:
        return _build_insert_rows(source, dimension, load_time, after_key=0)
    attributes = _get_attribute_columns(source, dimension)
    current = disable_broadcast_if_large(target)
    changes = materialize(detect_changes(source, current, [dimension.id], attributes))
    if changes.isEmpty():
        return target

    updated = _overwrite_attributes(
        target, changes, dimension, attributes, load_time
    ).select(*target.columns)
    new_members = changes.filter(F.col("change_type") == NEW).select(*source.columns)
    max_key = target.agg(F.max(dimension.key)).first()[0]
    return updated.unionByName(
        _build_insert_rows(new_members, dimension, load_time, max_key)
    )


def merge_scd2(
    target: DataFrame | None,
    source: DataFrame,
    dimension: Dimension,
    tracked_columns: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Apply a Type 2 merge to ``tracked_columns`` and a Type 1 merge to all other columns.

    A tracked change inserts a version with a new key on the load date and expires the current one
    the day before. Other changes are corrections and are written to every version of the member.
    """
    if target is None:
        return _build_insert_rows(
            as_first_versions(source), dimension, load_time, after_key=0
        )
    attributes = _get_attribute_columns(source, dimension)
    is_current = F.col("row_status") == CURRENT
    current = disable_broadcast_if_large(target).filter(is_current)
    changes = materialize(
        detect_changes(source, current, [dimension.id], attributes, ["version_no"])
    )
    if changes.isEmpty():
        return target

    max_key, max_effective_date = target.agg(
        F.max(dimension.key), F.max("effective_date")
    ).first()
    if max_effective_date and load_time.date() < max_effective_date:
        raise ValueError(
            f"{dimension.table} has a version from {max_effective_date}; "
            f"a load dated {load_time.date()} would overlap it"
        )

    load_date = date_literal(load_time.date())
    untracked_columns = [name for name in attributes if name not in tracked_columns]
    expiry_updates = {
        "expiration_date": F.date_sub(load_date, 1),
        "row_status": F.lit(EXPIRED),
        "updated_at": timestamp_literal(load_time),
    }
    updated = _overwrite_attributes(
        target, changes, dimension, untracked_columns, load_time
    )
    updated = _set_where(
        updated, is_current & _changed_any(tracked_columns), expiry_updates
    ).select(*target.columns)

    validity_columns = build_validity_columns(
        F.expr("coalesce(version_no, 0) + 1"), load_date, F.lit(None).cast("date")
    )
    new_versions = changes.filter(
        (F.col("change_type") == NEW) | _changed_any(tracked_columns)
    )
    new_versions = new_versions.withColumns(validity_columns).select(
        *source.columns, *validity_columns
    )
    return updated.unionByName(
        _build_insert_rows(new_versions, dimension, load_time, max_key)
    )


def with_unknown_member(members: DataFrame, key: str) -> DataFrame:
    """Add the unknown member that failed lookups reference, so inner joins keep those facts.

    Its string columns are ``Unknown`` and its other non-key columns null, so no id or date matches.
    """
    label_exprs = [
        f"'{UNKNOWN_LABEL}' AS {name}"
        for name, dtype in members.dtypes
        if dtype == "string"
    ]
    unknown_member = members.sparkSession.sql(
        f"SELECT {', '.join([f'{UNKNOWN_KEY} AS {key}', *label_exprs])}"
    )
    return members.unionByName(unknown_member, allowMissingColumns=True)


def _get_attribute_columns(source: DataFrame, dimension: Dimension) -> list[str]:
    return [name for name in source.columns if name != dimension.id]


def _changed_any(columns: Sequence[str]) -> Column:
    return F.arrays_overlap(
        "changed_columns", F.lit(list(columns)).cast("array<string>")
    )


def _set_where(
    df: DataFrame, condition: Column, assignments: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def _overwrite_attributes(
    target: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Overwrite ``columns`` in the target rows and attach each member's ``changed_columns``."""
    updates = changes.filter(F.col("change_type") == CHANGED).selectExpr(
        dimension.id, "changed_columns", *[f"{name} AS _new_{name}" for name in columns]
    )
    assignments = {name: F.col(f"_new_{name}") for name in columns}
    assignments["updated_at"] = timestamp_literal(load_time)
    return _set_where(
        target.join(updates, dimension.id, "left"), _changed_any(columns), assignments
    )


def _build_insert_rows(
    members: DataFrame, dimension: Dimension, load_time: datetime, after_key: int | None
) -> DataFrame:
    load_timestamp = timestamp_literal(load_time)
    keyed = dimension.number(members, start=max(after_key or 0, 0) + 1)
    return keyed.withColumns(
        {"inserted_at": load_timestamp, "updated_at": load_timestamp}
    )
