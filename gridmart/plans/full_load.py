"""Full reloads of the star and constellation schemas. Surrogate keys restart at 1 on every run."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from gridmart.olap.racing import build_racing_cube
from gridmart.operators.checks import (
    reconcile_counts,
    reconcile_control_totals,
    count_table_rows,
)
from gridmart.operators.cleanse import VERBATIM, union_tagged
from gridmart.operators.sequences import get_distinct_numbers
from gridmart.plans.source_load import load_tables
from gridmart.quality.warehouse import find_star_violations
from gridmart.reports.cube import team_seasons
from gridmart.sources import layouts
from gridmart.sources.delivery import stage_delivery
from gridmart.sources.export import export_csv
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables
from gridmart.warehouse import constellation, star
from gridmart.warehouse.facts import ENTRY

FINDINGS_TABLE = "load_findings"
COUNTS_TABLE = "load_counts"

# Maps each star table to the source table its row count is reconciled against.
_STAR_SOURCES = {
    "dim_race": "races",
    "dim_circuit": "circuits",
    "dim_driver": "drivers",
    "dim_constructor": "constructors",
    "dim_status": "statuses",
    "fact_race_result": "results",
    "fact_qualifying": "qualifying",
    "fact_lap_time": "lap_times",
    "fact_pit_stop": "pit_stops",
    "fact_driver_standing": "driver_standings",
}

_RESULT_FILES = (
    layouts.CIRCUITS,
    layouts.STATUSES,
    layouts.CONSTRUCTORS,
    layouts.DRIVERS,
    layouts.RACES,
    layouts.RESULTS,
)


class LoadValidationError(Exception):
    """A strict load failed validation and left the warehouse unchanged; see ``findings``."""

    def __init__(self, message: str, findings: DataFrame) -> None:
        super().__init__(message)
        self.findings = findings


def write_warehouse(
    tables: Tables, target: TableStore, facts: tuple[str, ...], by_season: bool = False
) -> None:
    """Overwrite all dimensions and the given facts in ``target``, or none of them if a step fails.

    ``by_season`` partitions the fact tables by season at the cost of an extra shuffle. This is
    worthwhile once a season spans several files, as single-season reports get partition pruning.
    """
    dimensions = [name for name in tables if name.startswith("dim_")]
    partitioned_facts = facts if by_season else ()

    def rebalance_by_season(fact: str) -> DataFrame:
        return tables[fact].hint("rebalance", "season")

    target.replace_all(
        ChainMap(
            LazyTables(
                {fact: partial(rebalance_by_season, fact) for fact in partitioned_facts}
            ),
            tables,
        ),
        names=[*dimensions, *facts],
        partition_by=dict.fromkeys(partitioned_facts, ["season"]),
    )


def load_star(
    source: Tables, target: TableStore, by_season: bool = False, strict: bool = False
) -> DataFrame:
    """Rebuild the star schema and return each table's expected and actual row counts and status.

    A fact table has fewer rows than expected if dimension lookups dropped any. Counts are stored in
    ``load_counts``; duplicate grain keys and nulls in required columns go to ``load_findings``. If
    there are any such findings, a ``strict`` load raises ``LoadValidationError`` instead of
    publishing.

    Source laps may contain duplicates, in which case they are shuffled only once.
    """
    tables = star.build_star(source)
    expected = {
        table: source[source_table] for table, source_table in _STAR_SOURCES.items()
    }
    expected["dim_date"] = tables["dim_date"]
    expected["fact_lap_time"] = get_distinct_numbers(source["lap_times"], ENTRY, "lap")

    with target.reload() as staging:
        write_warehouse(tables, staging, star.FACT_TABLES, by_season)
        checks = {
            COUNTS_TABLE: lambda: reconcile_counts(expected, staging),
            FINDINGS_TABLE: lambda: find_star_violations(staging),
        }
        staging.replace_all(LazyTables(checks))
        if strict and (violations := staging[FINDINGS_TABLE].collect()):
            messages = sorted(
                f"{row.table_name} ({row.column_name}): {row.rule}"
                for row in violations
            )
            raise LoadValidationError(
                f"broken rules: {'; '.join(messages)}", staging[FINDINGS_TABLE]
            )
    return target[COUNTS_TABLE]


def load_constellation(
    source: Tables, target: TableStore, by_season: bool = False
) -> DataFrame:
    """Rebuild the constellation schema and return row and failed lookup counts per table."""
    tables = constellation.build_constellation(source)
    write_warehouse(tables, target, constellation.FACT_TABLES, by_season)
    return _count_constellation_rows({name: target[name] for name in tables})


def export_constellation(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Build the constellation from a CSV delivery, without cleansing its text, and export it.

    Returns the same counts as ``load_constellation``, computed from the exported files.
    """
    staging = TableStore.scratch(lines_df.sparkSession, "staging")
    source = stage_delivery(lines_df, layouts.WAREHOUSE_INPUTS, VERBATIM, staging)
    tables = constellation.build_constellation(source)
    return _count_constellation_rows(
        export_csv(lines_df.sparkSession, tables, output_dir)
    )


def _count_constellation_rows(tables: Tables) -> DataFrame:
    def build_null_key_filters(key: str) -> dict[str, str]:
        facts = [
            name for name in constellation.FACT_TABLES if key in tables[name].columns
        ]
        return dict.fromkeys(facts, f"{key} IS NULL")

    return count_table_rows(
        tables,
        null_race_keys=build_null_key_filters("race_key"),
        null_driver_keys=build_null_key_filters("driver_key"),
    )


def reconcile_delivery(
    lines_df: DataFrame, control_totals: Mapping[str, int], output_dir: str
) -> DataFrame:
    """Load a delivery into ``<output_dir>/source`` and ``<output_dir>/star``; reconcile row counts.

    ``control_totals`` holds the sender's row count for each source table and, optionally, the
    number of days in ``dim_date``. Each star table should match its source table's count. Unlike
    counts derived from the input, control totals detect truncated or missing files. A mismatch
    does not fail the load.
    """
    source = TableStore(lines_df.sparkSession, f"{output_dir}/source")
    warehouse = TableStore(lines_df.sparkSession, f"{output_dir}/star")
    load_tables(lines_df, source, layouts.DELIVERED_FILES)
    write_warehouse(star.build_star(source), warehouse, star.FACT_TABLES)

    star_to_source = {**_STAR_SOURCES, "dim_date": "dim_date"}
    source_totals = {
        table: count for table, count in control_totals.items() if table != "dim_date"
    }
    star_totals = {
        table: control_totals[src]
        for table, src in star_to_source.items()
        if src in control_totals
    }
    layers = {"source": (source_totals, source), "star": (star_totals, warehouse)}
    reconciliations = {
        name: reconcile_control_totals(*layer)
        for name, layer in layers.items()
        if layer[0]
    }
    return union_tagged(reconciliations, "layer")


def team_seasons_from_delivery(
    lines_df: DataFrame, source: TableStore, warehouse: TableStore
) -> DataFrame:
    """Load a CSV delivery into source tables and a star schema, then return team season totals.

    Only the files and tables needed for race results are loaded.
    """
    load_tables(lines_df, source, _RESULT_FILES)
    write_warehouse(star.build_star(source), warehouse, ("fact_race_result",))
    return team_seasons(build_racing_cube(warehouse))
