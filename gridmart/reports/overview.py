"""Overview of results and laps at five grains, with summary tables that avoid most fact scans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmart.olap import racing
from gridmart.olap.cube import Cube
from gridmart.olap.model import Summary
from gridmart.operators.cleanse import union_all

# For each measure group, maps the overview's output columns to their source measures.
_MEASURES = {
    "results": (
        racing.RESULTS,
        {
            "fact_rows": "entries",
            "best_position": "best_finish",
            "points": "points",
            "win_rate": "win_rate",
        },
    ),
    "laps": (
        racing.LAPS,
        {
            "fact_rows": "lap_count",
            "best_position": "best_lap_position",
            "avg_lap_seconds": "avg_lap_seconds",
        },
    ),
}

_GRAINS = {
    "season": ("season",),
    "season_circuit": ("season", "circuit_key"),
    "season_circuit_driver": ("season", "circuit_key", "driver_key"),
}

# Maps each request to its grouping attributes and the SQL expression for its member label.
_REQUESTS = {
    "total": ((), "NULL"),
    "season": (("season",), "season"),
    "country": (("country",), "country"),
    "nationality": (("driver_nationality",), "driver_nationality"),
    "month": (("year", "month"), "format_string('%04d-%02d', year, month)"),
}

SUMMARIES = tuple(
    Summary(group.name, name, group_by, tuple(columns.values()))
    for group, columns in _MEASURES.values()
    for name, group_by in _GRAINS.items()
)


def run_requests(cube: Cube) -> DataFrame:
    """Run each request and return its non-empty members and the source the cube routed it to."""

    def run_request(label: str, request: str) -> DataFrame:
        (group, columns), (group_by, member_expr) = _MEASURES[label], _REQUESTS[request]
        measures = list(columns.values())
        return cube.totals(group_by, measures).selectExpr(
            f"'{label}' AS measure_group",
            f"'{request}' AS request",
            f"string({member_expr}) AS member",
            f"'{cube.served_from(group_by, measures)[group.name]}' AS served_from",
            *(f"{measure} AS {column}" for column, measure in columns.items()),
        )

    request_results = (
        run_request(label, request) for label in _MEASURES for request in _REQUESTS
    )
    return union_all(request_results).filter("fact_rows > 0")
