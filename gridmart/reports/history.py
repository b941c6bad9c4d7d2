"""Reports on SCD Type 2 driver versions and load auditing in the history warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.aggregation import (
    ROW_COUNT,
    Measure,
    aggregate,
    get_rollup_measures,
    aggregate_fact,
)
from gridmart.operators.cleanse import union_all, union_tagged
from gridmart.operators.groups import attach_aggregates
from gridmart.operators.keys import UNKNOWN_KEY
from gridmart.operators.lookups import (
    coalesce_to_unknown,
    point_in_time_join,
    disable_broadcast_if_large,
)
from gridmart.operators.versions import CURRENT
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import CONSTRUCTOR, DRIVER, RACE
from gridmart.warehouse.facts import POINTS_TYPE
from gridmart.warehouse.history import APPENDED_TABLES

# Maps each row count column of the load log to the fact tables it covers.
_LOGGED_FACTS = {
    "result_rows": ["fact_race_result"],
    "qualifying_rows": ["fact_qualifying"],
    "lap_rows": ["fact_lap_time"],
    "stop_rows": ["fact_pit_stop"],
    "standing_rows": ["fact_driver_standing", "fact_constructor_standing"],
    "weekend_rows": ["fact_race_weekend"],
}

_UNKNOWN_COUNTS = {
    "unknown_race_rows": RACE,
    "unknown_driver_rows": DRIVER,
    "unknown_team_rows": CONSTRUCTOR,
}


def version_history(
    history: Tables, driver_refs: Sequence[str] | None = None
) -> DataFrame:
    """Return the given drivers' versions (default: all) by effective date, with result counts."""
    versions = history["dim_driver"].filter(F.col("driver_key") != UNKNOWN_KEY)
    if driver_refs is not None:
        versions = versions.filter(F.col("driver_ref").isin(*driver_refs))
    versions_with_counts = attach_aggregates(
        versions, history["fact_race_result"], ["driver_key"], race_entries="count(*)"
    )
    sorted_versions = versions_with_counts.orderBy(
        "driver_id", "effective_date", "version_no"
    )
    return sorted_versions.fillna({"race_entries": 0}).select(
        "driver_id",
        "version_no",
        "driver_key",
        "full_name",
        "code",
        "nationality",
        "effective_date",
        "expiration_date",
        "row_status",
        "race_entries",
    )


def load_log(history: Tables) -> DataFrame:
    """Return each load's status and stored fact row counts, ordered by audit key."""
    audit_keys = [
        history[table].select("audit_key", F.lit(column).alias("counts_as"))
        for column, tables in _LOGGED_FACTS.items()
        for table in tables
        if table in history
    ]
    loads = history["dim_audit"]
    audit_keys.append(loads.select("audit_key", F.lit("load").alias("counts_as")))
    counts = [
        F.count_if(F.col("counts_as") == column).alias(column)
        for column in _LOGGED_FACTS
    ]
    load_stats = loads.join(
        union_all(audit_keys).groupBy("audit_key").agg(*counts), "audit_key"
    )
    return load_stats.select(
        "audit_key",
        "batch_status",
        "rows_inserted",
        *_LOGGED_FACTS,
        "error_message",
        "started_at",
        "ended_at",
    ).orderBy("audit_key")


def lineage(history: Tables) -> DataFrame:
    """Summarize lineage per load and appended fact table.

    Reports the source system, row count, unknown member counts and race date range.
    An unknown member count is null if the fact table has no key for that dimension.
    """
    race_dates = disable_broadcast_if_large(history[RACE.table]).select(
        RACE.key, "race_date"
    )

    def summarize_by_load(table: str) -> DataFrame:
        fact = history[table]
        unknown_counts = {
            name: Measure("sum", f"IF({dimension.key} = {UNKNOWN_KEY}, 1, 0)")
            for name, dimension in _UNKNOWN_COUNTS.items()
            if dimension.key in fact.columns
        }
        counts = {"stored_rows": ROW_COUNT, **unknown_counts}
        race_totals = aggregate(fact, ["audit_key", RACE.key], counts).join(
            race_dates, RACE.key
        )
        date_range = {
            "first_race_date": Measure("min", "race_date"),
            "last_race_date": Measure("max", "race_date"),
        }
        totals = aggregate(
            race_totals, ["audit_key"], {**get_rollup_measures(counts), **date_range}
        )
        return (
            history["dim_audit"]
            .join(totals, "audit_key", "left")
            .fillna(0, list(counts))
        )

    return union_tagged(
        {table: summarize_by_load(table) for table in APPENDED_TABLES}, "table_name"
    ).select(
        "audit_key",
        "table_name",
        "source_system",
        "batch_status",
        "stored_rows",
        *_UNKNOWN_COUNTS,
        "first_race_date",
        "last_race_date",
    )


def link_counts(history: Tables) -> DataFrame:
    """Count each appended fact table's ``stored_rows`` by referenced race, driver and team.

    Members are identified by natural key: -1 if unknown, or null if the fact lacks that dimension.
    """

    def count_references(fact: DataFrame) -> DataFrame:
        id_lookups = [
            history[dim.table].select(
                dim.key, coalesce_to_unknown(dim.id).alias(dim.id)
            )
            for dim in _UNKNOWN_COUNTS.values()
            if dim.key in fact.columns
        ]
        return aggregate_fact(fact, id_lookups, {"stored_rows": ROW_COUNT})

    return union_tagged(
        {table: count_references(history[table]) for table in APPENDED_TABLES},
        "table_name",
    )


def links_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``link_counts`` snapshots side by side, using 0 where one has no matching rows."""
    snapshots = {"rows_before": before, "rows_after": after}
    counts = [
        F.expr(f"sum(IF(state = '{name}', stored_rows, 0)) AS {name}")
        for name in snapshots
    ]
    group_by = ["table_name", *(dim.id for dim in _UNKNOWN_COUNTS.values())]
    return union_tagged(snapshots, "state").groupBy(group_by).agg(*counts)


def points_as_was_and_as_is(source: Tables, versions: DataFrame) -> DataFrame:
    """Return entries and points per season by race-day (as-was) and current (as-is) nationality.

    Results are pre-aggregated by driver and date before the point-in-time join.
    """
    race_dates = source["races"].select("race_id", "season", "race_date")
    daily_totals = aggregate_fact(
        source["results"].join(race_dates, "race_id"),
        ["driver_id", "season", "race_date"],
        {"entries": ROW_COUNT, "points": Measure("sum", "points")},
    )
    as_was = versions.withColumnRenamed("nationality", "as_was")
    as_is = versions.filter(F.col("row_status") == CURRENT)
    joined = point_in_time_join(
        daily_totals, as_was, "driver_id", "race_date", ["as_was"], "inner"
    ).join(as_is.selectExpr("driver_id", "nationality AS as_is"), "driver_id")
    views = ["as_was", "as_is"]
    unpivoted = joined.unpivot(
        ["season", "entries", "points"], views, "view", "nationality"
    )
    agg_exprs = [
        F.sum(F.expr(f"IF(view = '{view}', coalesce({measure}, 0), 0)"))
        .cast(sql_type)
        .alias(f"{measure}_{view}")
        for view in views
        for measure, sql_type in (("entries", "bigint"), ("points", POINTS_TYPE))
    ]
    return unpivoted.groupBy("season", "nationality").agg(*agg_exprs)
