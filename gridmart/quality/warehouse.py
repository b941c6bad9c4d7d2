"""Data quality checks on a loaded warehouse. Each returns a row per table, column and failed rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.checks import (
    count_column_violations,
    find_orphan_keys,
    not_null,
)
from gridmart.operators.cleanse import union_all, union_tagged
from gridmart.operators.keys import Dimension
from gridmart.operators.sequences import count_duplicates_per_block
from gridmart.tables import Tables

# Grain of each fact table: its key columns and an optional sequence column within that key.
_STAR_GRAINS = {
    "fact_race_result": (["result_id"], None),
    "fact_qualifying": (["race_key", "driver_key"], None),
    "fact_lap_time": (["race_key", "driver_key"], "lap"),
    "fact_pit_stop": (["race_key", "driver_key"], "stop_no"),
    "fact_driver_standing": (["race_key", "driver_key"], None),
}

_STAR_REQUIRED_COLUMNS = {
    "dim_race": ("race_name", "season", "round_no"),
    "dim_circuit": ("circuit_name",),
    "dim_driver": ("full_name",),
    "dim_constructor": ("constructor_name",),
    "dim_status": ("status_text",),
    "fact_race_result": ("points", "laps"),
    "fact_qualifying": ("quali_position",),
    "fact_lap_time": ("time_ms",),
    "fact_pit_stop": ("lap",),
    "fact_driver_standing": (
        "standing_position",
        "cumulative_points",
        "cumulative_wins",
    ),
}


def find_star_violations(star: Tables) -> DataFrame:
    """Count duplicate rows at each fact table's grain, and nulls in required columns."""
    duplicates = {
        table: count_duplicates_per_block(star[table], keys, seq_col or "0").select(
            F.lit(", ".join([*keys, seq_col] if seq_col else keys)).alias(
                "column_name"
            ),
            F.lit("unique").alias("rule"),
            F.col("repeats").alias("violations"),
        )
        for table, (keys, seq_col) in _STAR_GRAINS.items()
    }
    nulls = {
        table: count_column_violations(star[table], not_null(*columns))
        for table, columns in _STAR_REQUIRED_COLUMNS.items()
    }
    return _sum_violations(
        union_all(union_tagged(counts, "table_name") for counts in (duplicates, nulls))
    )


def find_key_errors(
    warehouse: Tables, dimensions: Sequence[Dimension], fact_tables: Sequence[str]
) -> DataFrame:
    """Count null or duplicate dimension keys, and null or orphaned foreign keys in fact tables."""
    dimension_keys = {
        d.table: warehouse[d.table].selectExpr(
            f"'{d.key}' AS column_name", f"{d.key} AS value"
        )
        for d in dimensions
    }
    invalid_keys = (
        union_tagged(dimension_keys, "table_name")
        .groupBy("table_name", "column_name", "value")
        .count()
        .filter("value IS NULL OR count > 1")
        .selectExpr(
            "table_name",
            "column_name",
            "IF(value IS NULL, 'null', 'repeated')",
            "count",
        )
    )
    orphan_keys = find_orphan_keys(
        {table: warehouse[table] for table in fact_tables},
        {dimension.key: warehouse[dimension.table] for dimension in dimensions},
        nulls_pass=False,
    ).selectExpr(
        "child_table",
        "column_name",
        "IF(missing_id IS NULL, 'null', 'unmatched')",
        "orphan_rows",
    )
    return _sum_violations(
        invalid_keys.union(orphan_keys).toDF(
            "table_name", "column_name", "rule", "violations"
        )
    )


def _sum_violations(violations: DataFrame) -> DataFrame:
    by_rule = violations.groupBy("table_name", "column_name", "rule")
    return by_rule.agg(F.sum("violations").alias("violations")).filter("violations > 0")
