"""Detect which races in the racing cube are affected by source changes, before building any cells.

Every cell belongs to one race, and depends on that race's rows and on which dimension members
exist. Arrival times are not trusted. Instead, three kinds of change are mapped to their races:

- Rows were inserted, updated or deleted. Each table has a digest per race, which requires one scan
  of the cube's input columns and no join.
- A dimension member arrived late. Unmatched IDs are stored with their race and looked up again.
- A dimension member was deleted. Only then is the source scanned for races that reference it.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.olap import racing
from gridmart.olap.model import MeasureGroup
from gridmart.operators.changes import diff_rows, compute_group_digests
from gridmart.operators.cleanse import union_tagged
from gridmart.session import materialize
from gridmart.sources.layouts import PARENT_TABLES
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse.dimensions import CIRCUIT, CONSTRUCTOR, DRIVER, RACE, STATUS

DIGESTS_TABLE = "cube_input_digests"
PENDING_IDS_TABLE = "cube_waiting_ids"

# Source tables for each measure group. Pit stops get their constructor from the results table.
_INPUTS_BY_MEASURE_GROUP = {
    racing.RESULTS.name: ("races", "results"),
    racing.QUALIFYING.name: ("races", "qualifying"),
    racing.LAPS.name: ("races", "lap_times"),
    racing.PIT_STOPS.name: ("races", "pit_stops", "results"),
    racing.STANDINGS.name: ("races", "driver_standings"),
}

# Columns the cube reads from those tables, besides the race ID. Other columns affect no cells.
_ENTRANT_KEYS = (DRIVER.id, CONSTRUCTOR.id)
_OUTCOME_COLUMNS = (
    "grid",
    "finish_position",
    "points",
    "laps",
    "time_ms",
    "fastest_lap_time",
)
CELL_INPUTS = {
    "races": (CIRCUIT.id, "season", "race_date"),
    "results": (*_ENTRANT_KEYS, STATUS.id, *_OUTCOME_COLUMNS),
    "qualifying": (*_ENTRANT_KEYS, "quali_position", "q1", "q2", "q3"),
    "lap_times": (DRIVER.id, "lap", "lap_position", "time_ms"),
    "pit_stops": (DRIVER.id, "lap", "duration_ms"),
    "driver_standings": (DRIVER.id, "standing_position", "points", "wins"),
}

_DIMENSIONS = (CIRCUIT, DRIVER, CONSTRUCTOR, STATUS)

_INPUT_OF_RACE = ["input", RACE.id]
_MEMBER_COLUMNS = ["id_column", "member_id"]


class SourceChanges:
    """Changes to the source since the cube was last refreshed.

    ``stored`` holds the cube's dimensions and the ``records`` from its last refresh. Without those
    records, ``is_everything`` is true and every race is treated as affected (a full refresh).
    """

    def __init__(self, source: Tables, stored: Tables) -> None:
        self._source, self._stored = source, stored
        self._members = _union_member_ids(
            {dim.id: source[PARENT_TABLES[dim.id]] for dim in _DIMENSIONS}
        )
        digests = {
            table: compute_group_digests(
                source[table].select(RACE.id, *columns), RACE.id
            )
            for table, columns in CELL_INPUTS.items()
        }
        self._digests = union_tagged(digests, "input")
        self.is_everything = DIGESTS_TABLE not in stored
        if self.is_everything:
            self._touched_inputs = set(CELL_INPUTS)
        else:
            self._digests = materialize(self._digests)
            self._touched = materialize(self._trace())
            changed_inputs = self._touched.select("input").distinct().collect()
            self._touched_inputs = {row.input for row in changed_inputs}

    def affect(self, group: MeasureGroup) -> bool:
        """Return whether any of the measure group's cells may have changed."""
        return not self._touched_inputs.isdisjoint(_INPUTS_BY_MEASURE_GROUP[group.name])

    def affected_races(self, group: MeasureGroup) -> DataFrame:
        """Return a superset of the race IDs whose stored cells in the group may have changed."""
        if self.is_everything:
            return self._stored[RACE.table].select(RACE.id)
        return self._races_touched_in(_INPUTS_BY_MEASURE_GROUP[group.name])

    def affected_source(self, group: MeasureGroup) -> Tables:
        """Return the source with only the group's input tables filtered to the affected races."""
        input_tables = _INPUTS_BY_MEASURE_GROUP[group.name]
        return ChainMap(
            {table: self._narrowed(table, input_tables) for table in input_tables},
            self._source,
        )

    def records(self) -> Tables:
        """Return the state the next refresh compares against. Publish it with the refreshed cells."""
        if not self._touched_inputs:
            return {}
        return LazyTables(
            {DIGESTS_TABLE: lambda: self._digests, PENDING_IDS_TABLE: self._waiting}
        )

    def _trace(self) -> DataFrame:
        changed_digests = diff_rows(self._stored[DIGESTS_TABLE], self._digests)
        resolved_ids = self._stored[PENDING_IDS_TABLE].join(
            self._members, _MEMBER_COLUMNS, "left_semi"
        )
        affected = changed_digests.select(_INPUT_OF_RACE).union(
            resolved_ids.select(_INPUT_OF_RACE)
        )

        previous_ids = _union_member_ids(
            {dim.id: self._stored[dim.table] for dim in _DIMENSIONS}
        )
        deleted_ids = materialize(
            previous_ids.join(self._members, _MEMBER_COLUMNS, "left_anti")
        )
        if not deleted_ids.isEmpty():
            references = _get_member_references(
                {table: self._source[table] for table in CELL_INPUTS}
            )
            affected = affected.union(
                references.join(deleted_ids, _MEMBER_COLUMNS, "left_semi").select(
                    _INPUT_OF_RACE
                )
            )
        return affected.dropna().distinct()

    def _waiting(self) -> DataFrame:
        tables = {
            table: self._narrowed(table, (table,))
            for table in sorted(self._touched_inputs)
        }
        pending_ids = (
            _get_member_references(tables)
            .distinct()
            .join(self._members, _MEMBER_COLUMNS, "left_anti")
        )
        if self.is_everything:
            return pending_ids
        unaffected_ids = self._stored[PENDING_IDS_TABLE].join(
            self._touched, _INPUT_OF_RACE, "left_anti"
        )
        return pending_ids.unionByName(unaffected_ids)

    def _races_touched_in(self, input_tables: tuple[str, ...]) -> DataFrame:
        return self._touched.filter(F.col("input").isin(*input_tables)).select(RACE.id)

    def _narrowed(self, table: str, input_tables: tuple[str, ...]) -> DataFrame:
        if self.is_everything:
            return self._source[table]
        return self._source[table].join(
            self._races_touched_in(input_tables), RACE.id, "left_semi"
        )


def _union_member_ids(tables: Tables) -> DataFrame:
    """Union the member IDs from ``tables``, which is keyed by ID column name."""
    ids = {
        column: df.selectExpr(f"{column} AS member_id") for column, df in tables.items()
    }
    return union_tagged(ids, "id_column")


def _get_member_references(tables: Tables) -> DataFrame:
    """Return each dimension member ID referenced in the tables, with the referencing row's race."""

    def unpivot_foreign_keys(df: DataFrame) -> DataFrame:
        id_columns = [dim.id for dim in _DIMENSIONS if dim.id in df.columns]
        return df.unpivot(RACE.id, id_columns, *_MEMBER_COLUMNS).dropna()

    return union_tagged(
        {table: unpivot_foreign_keys(df) for table, df in tables.items()}, "input"
    )
