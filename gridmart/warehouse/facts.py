"""Builders for the racing fact tables, using source tables and a warehouse's key lookups.

The season is denormalized onto every fact table. Most reports group or filter by it, so a table
partitioned by season can serve them without a join and with partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import age_in_years
from gridmart.functions.durations import duration_ms
from gridmart.functions.numbers import flag
from gridmart.operators.cleanse import union_tagged
from gridmart.operators.groups import (
    get_first_rows,
    add_gap_to_best,
    aggregate_for_skew_join,
)
from gridmart.operators.keys import Dimension
from gridmart.operators.sequences import (
    BLOCK,
    join_per_block,
    pack_blocks,
    unpack_blocks,
    deduplicate_events,
)
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import (
    CIRCUIT,
    CONSTRUCTOR,
    DRIVER,
    GRAND_PRIX,
    RACE,
    SESSION_TYPE,
    SPRINT,
    STATUS,
)
from gridmart.warehouse.fact_keys import FactKeys

# Composite key of an entry: one driver's participation in one race.
ENTRY = ["race_id", "driver_id"]

# Longer stops are repairs or race suspensions and don't reflect pit crew performance.
LONGEST_REGULAR_STOP_MS = 60_000

# Data type for all points totals.
POINTS_TYPE = "decimal(18,2)"

IS_WIN = "finish_position = 1"
IS_PODIUM = "finish_position <= 3"
IS_POLE = "grid = 1"
IS_OUTLIER = f"duration_ms > {LONGEST_REGULAR_STOP_MS}"

_LAP_COLUMNS = (*ENTRY, "lap", "lap_position", "time_ms")
_RESULT_DIMENSIONS = (CIRCUIT, DRIVER, CONSTRUCTOR, STATUS)
_EVENT_KEYS = ("season", "date_key", "race_key", "circuit_key", "driver_key")
_TEAM_EVENT_KEYS = (*_EVENT_KEYS, "constructor_key")
_RESULT_KEYS = (*_TEAM_EVENT_KEYS, "status_key")


def lowest_team_per_entry(results: DataFrame) -> DataFrame:
    """Return each entry's team, using the lowest constructor id if the driver shared cars."""
    return aggregate_for_skew_join(results, ENTRY, constructor_id="min(constructor_id)")


def first_team_per_entry(results: DataFrame) -> DataFrame:
    """Return each entry's team. For shared cars, use the first result's team, even if null."""
    return get_first_rows(
        results.select(*ENTRY, "result_id", "constructor_id"), ENTRY, "result_id"
    )


def build_race_result_fact(results: DataFrame, lookups: FactKeys) -> DataFrame:
    """Build the Grand Prix result fact, with win, podium and finish flags."""
    keyed_df = lookups.attach(
        results, *_RESULT_DIMENSIONS, attributes={STATUS: ["is_classified"]}
    )
    derived_columns = {
        "fastest_lap_ms": duration_ms("fastest_lap_time"),
        "is_win": flag(IS_WIN),
        "is_podium": flag(IS_PODIUM),
        "is_finished": flag("is_classified = 1"),
    }
    source_columns = ("grid", "finish_position", "points", "laps", "time_ms")
    return keyed_df.withColumns(derived_columns).selectExpr(
        "result_id", *_RESULT_KEYS, *source_columns, *derived_columns
    )


def union_session_results(source: Tables) -> DataFrame:
    """Union the Grand Prix and sprint results, tagging each row with its session type key."""
    results_by_session = {
        GRAND_PRIX: source["results"],
        SPRINT: source["sprint_results"],
    }
    return union_tagged(results_by_session, SESSION_TYPE.key)


def build_session_result_fact(
    results: DataFrame, lookups: FactKeys, *extra_columns: str
) -> DataFrame:
    """Build the result fact from ``union_session_results``, with age, positions gained and flags.

    Sprints use the date of their Grand Prix. ``positions_gained`` is null for a pit lane start
    (grid 0), and an entry with an unknown status counts as a DNF.
    """
    attributes = {
        CIRCUIT: ["country"],
        DRIVER: ["dob", "nationality_country"],
        STATUS: ["is_classified"],
    }
    keyed_df = lookups.attach(results, *_RESULT_DIMENSIONS, attributes=attributes)
    source_columns = (
        "car_number",
        "grid",
        "finish_position",
        "position_text",
        "position_order",
        "points",
        "laps",
        "time_ms",
        "fastest_lap",
        "fastest_lap_rank",
        "fastest_lap_speed",
    )
    derived_columns = {
        "fastest_lap_ms": duration_ms("fastest_lap_time"),
        "driver_age": age_in_years("dob", "race_date"),
        "positions_gained": F.expr(
            "IF(grid > 0, CAST(grid AS BIGINT) - position_order, NULL)"
        ),
        "is_win": flag(IS_WIN),
        "is_podium": flag(IS_PODIUM),
        "is_pole": flag(IS_POLE),
        "is_points_finish": flag("points > 0"),
        "is_home_race": flag("nationality_country = country"),
        "is_dnf": flag("NOT is_classified <=> 1"),
    }
    id_columns = (SESSION_TYPE.key, "result_id", *extra_columns)
    return keyed_df.withColumns(derived_columns).selectExpr(
        *id_columns, *_RESULT_KEYS, *source_columns, *derived_columns
    )


def parse_qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Parse the Q1, Q2 and Q3 times to milliseconds and add the fastest as ``best_lap_ms``."""
    segment_times = {
        f"{segment}_ms": duration_ms(segment) for segment in ("q1", "q2", "q3")
    }
    parsed_df = qualifying.withColumns(segment_times).withColumn(
        "best_lap_ms", F.least(*segment_times)
    )
    return parsed_df.drop("q1", "q2", "q3", "car_number")


def with_pole_gaps(
    times: DataFrame, lookups: FactKeys, all_times: DataFrame | None = None
) -> DataFrame:
    """Add the gap to the race's fastest qualifying lap, and flags for the segments reached.

    If ``times`` covers only part of each session, pass ``all_times`` to take the fastest lap from
    it. Skew handling is applied to the hot race keys in ``lookups``.
    """
    hot_keys = lookups.hot.get(RACE.id, ())
    gaps = add_gap_to_best(
        times, [RACE.id], "best_lap_ms", "gap_ms", "gap_pct", all_times, hot_keys
    )
    return gaps.withColumns(
        {
            "reached_q2": flag("q2_ms IS NOT NULL"),
            "reached_q3": flag("q3_ms IS NOT NULL"),
        }
    )


def build_qualifying_fact(times: DataFrame, lookups: FactKeys) -> DataFrame:
    """Add dimension keys to the output of ``parse_qualifying_times``, with or without pole gaps."""
    id_columns = ("qualify_id", *ENTRY, "constructor_id")
    measures = [column for column in times.columns if column not in id_columns]
    keyed_df = lookups.attach(times, CIRCUIT, DRIVER, CONSTRUCTOR)
    return keyed_df.selectExpr("qualify_id", "race_id", *_TEAM_EVENT_KEYS, *measures)


def deduplicate_laps(laps: DataFrame) -> DataFrame:
    """Deduplicate laps and assign them to blocks. Input with a block column is assumed unique."""
    if BLOCK in laps.columns:
        return laps
    return deduplicate_events(laps.select(*_LAP_COLUMNS), ENTRY, "lap")


def lap_times(
    laps: DataFrame,
    lookups: FactKeys,
    teams: DataFrame | None = None,
    cluster_by: Sequence[Column] = (),
) -> DataFrame:
    """Build the deduplicated lap time fact, with a team key if ``teams`` maps entries to teams.

    This is by far the largest table. Lookups run once per block of laps, so the laps go through a
    single join, on a key that high-volume drivers or races can't skew. Laps that may contain
    duplicates are packed to deduplicate them. They stay packed through that join and through the
    shuffle on ``cluster_by``, a sequence of expressions over the key columns.
    """
    may_have_duplicates = BLOCK not in laps.columns
    if may_have_duplicates:
        laps = pack_blocks(laps.select(*_LAP_COLUMNS), ENTRY, "lap")
    blocks = laps.select(*ENTRY, BLOCK).distinct()
    if teams is None:
        key_columns = _EVENT_KEYS
        blocks = lookups.attach(blocks, CIRCUIT, DRIVER)
    else:
        key_columns = _TEAM_EVENT_KEYS
        blocks = lookups.attach(
            blocks.join(teams, ENTRY, "left"), CIRCUIT, DRIVER, CONSTRUCTOR
        )
    keyed_df = join_per_block(laps, blocks, ENTRY, "inner")
    if cluster_by:
        keyed_df = keyed_df.withColumn("_cluster", F.struct(*cluster_by)).hint(
            "rebalance", "_cluster"
        )
    if may_have_duplicates:
        keyed_df = unpack_blocks(keyed_df)
    return keyed_df.selectExpr(*ENTRY, "lap", *key_columns, "lap_position", "time_ms")


def pit_stops(stops: DataFrame, lookups: FactKeys, teams: DataFrame) -> DataFrame:
    """Build the pit stop fact, flagging unusually long stops as outliers."""
    keyed_df = lookups.attach(
        stops.join(teams, ENTRY, "left"), CIRCUIT, DRIVER, CONSTRUCTOR
    )
    fact_df = keyed_df.selectExpr(
        *ENTRY, "stop_no", *_TEAM_EVENT_KEYS, "lap", "time_of_day", "duration_ms"
    )
    return fact_df.withColumn("is_outlier", flag(IS_OUTLIER))


def build_standings_fact(
    standings: DataFrame,
    lookups: FactKeys,
    dimension: Dimension,
    mark_final: bool = False,
) -> DataFrame:
    """Build the periodic snapshot of driver or constructor standings after each race.

    Points and wins are cumulative. They are copied as published, since they include deductions
    that results don't show. ``mark_final`` flags the standings after a season's last race.
    """
    flag_columns = (
        [flag("is_season_finale = 1").alias("is_final_standing")] if mark_final else []
    )
    attributes = {RACE: ["is_season_finale"]} if mark_final else {}
    return lookups.attach(standings, dimension, attributes=attributes).select(
        "standing_id",
        "season",
        "date_key",
        "race_key",
        dimension.key,
        "standing_position",
        F.col("points").alias("cumulative_points"),
        F.col("wins").alias("cumulative_wins"),
        *flag_columns,
    )
