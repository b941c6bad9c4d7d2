"""Validity periods of a Type 2 dimension, derived from its change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.dates import date_literal
from gridmart.functions.numbers import flag
from gridmart.operators.groups import get_latest_rows

BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)
CURRENT = "Current"
EXPIRED = "Expired"


def build_validity_columns(
    version_no: Column, start: Column, next_start: Column
) -> dict[str, Column]:
    """Build a version's validity columns. ``next_start`` is null for the current version.

    The first version is backdated to ``BEGINNING_OF_TIME`` so that earlier facts still match it.
    """
    return {
        "version_no": version_no.cast("int"),
        "effective_date": F.when(
            version_no == 1, date_literal(BEGINNING_OF_TIME)
        ).otherwise(start),
        "expiration_date": F.coalesce(
            F.date_sub(next_start, 1), date_literal(END_OF_TIME)
        ),
        "row_status": F.when(next_start.isNull(), CURRENT).otherwise(EXPIRED),
    }


def as_first_versions(members: DataFrame) -> DataFrame:
    """Mark each row as its member's first and current version, valid for all dates."""
    null_date = F.lit(None).cast("date")
    return members.withColumns(
        build_validity_columns(F.lit(1), start=null_date, next_start=null_date)
    )


def build_versions_from_edits(
    change_log: DataFrame,
    id_column: str,
    timestamp_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build each member's full version history from the source's complete change log.

    A change in ``tracked_columns`` starts a version on the day of the edit. Other columns are
    Type 1: all versions show their latest value. If several versions start on one day, all but the
    last expire before their effective date; they are kept but match no date. Edits with the same
    id and timestamp must be duplicates.

    No task sorts a member's entire log. Edits are compared within each day, and only one summary
    row per day is compared across days.
    """
    intraday_changes = _get_intraday_changes(
        change_log, id_column, timestamp_column, tracked_columns
    )
    start_days = _get_version_start_days(intraday_changes, id_column)
    version_starts = intraday_changes.join(start_days, [id_column, "_day"]).filter(
        "_step > _carried"
    )
    validity_columns = build_validity_columns(
        version_no=F.expr("_opened_so_far - _steps + _step"),
        start=F.col("_day"),
        next_start=F.expr("IF(_step < _steps, _day, _next_day)"),
    )
    versions = version_starts.withColumns(validity_columns).select(
        id_column, "_state.*", *validity_columns
    )
    return versions.join(
        get_latest_rows(
            change_log.drop(*tracked_columns), [id_column], timestamp_column
        ),
        id_column,
    )


def _get_intraday_changes(
    change_log: DataFrame,
    id_column: str,
    timestamp_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the first state and later changes per member and day, numbered from 1 in ``_step``."""
    intraday_window = Window.partitionBy(id_column, "_day").orderBy(timestamp_column)
    return (
        change_log.select(
            id_column, timestamp_column, F.struct(*tracked_columns).alias("_state")
        )
        .distinct()
        .withColumn("_day", F.to_date(timestamp_column))
        .withColumn("_previous", F.lag("_state").over(intraday_window))
        .filter("NOT _state <=> _previous")
        .select(
            id_column,
            "_day",
            "_state",
            F.row_number().over(intraday_window).alias("_step"),
        )
    )


def _get_version_start_days(intraday_changes: DataFrame, id_column: str) -> DataFrame:
    """Return each version start day with its state count, running version count and next start day.

    ``_carried`` is 1 if the day's first state is unchanged from the member's previous state.
    """
    member_window = Window.partitionBy(id_column).orderBy("_day")
    daily_summary = intraday_changes.groupBy(id_column, "_day").agg(
        F.max("_step").alias("_steps"),
        F.min_by("_state", "_step").alias("_first"),
        F.max_by("_state", "_step").alias("_last"),
    )
    return (
        daily_summary.withColumn(
            "_carried", flag(F.col("_first") == F.lag("_last").over(member_window))
        )
        .filter("_steps > _carried")
        .withColumn(
            "_opened_so_far", F.sum(F.expr("_steps - _carried")).over(member_window)
        )
        .withColumn("_next_day", F.lead("_day").over(member_window))
        .drop("_first", "_last")
    )
