"""Compare three warehouses built from one source for missing, duplicate or mismatched fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.cleanse import union_tagged
from gridmart.operators.keys import Dimension
from gridmart.operators.lookups import OnMiss, look_up_key, disable_broadcast_if_large
from gridmart.operators.skew import find_hot_keys
from gridmart.session import run_in_parallel, materialize
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import (
    CONSTRUCTOR,
    DRIVER,
    GRAND_PRIX,
    RACE,
    SESSION_TYPE,
)

_SHARED_DIMENSIONS = (RACE, DRIVER, CONSTRUCTOR)

# Facts common to all three warehouses: (candidate table names, dimensions to compare on).
_SHARED_FACTS: dict[str, tuple[tuple[str, ...], tuple[Dimension, ...]]] = {
    "results": (("fact_race_result", "fact_result"), _SHARED_DIMENSIONS),
    "qualifying": (("fact_qualifying",), _SHARED_DIMENSIONS),
    "laps": (("fact_lap_time",), (RACE, DRIVER)),
    "stops": (("fact_pit_stop",), _SHARED_DIMENSIONS),
    "driver_standings": (("fact_driver_standing",), (RACE, DRIVER)),
}


def compare_warehouses(
    star: Tables, constellation: Tables, history: Tables
) -> DataFrame:
    """Return the (fact, race, driver, team) groups whose row counts differ between warehouses.

    Rows are compared on natural keys, so surrogate keys and SCD versions don't affect the result.
    Missing and unknown-member surrogate keys map to a null natural key. Sprints are excluded.
    """
    warehouses = {
        "star_rows": star,
        "enriched_rows": constellation,
        "history_rows": history,
    }
    spark = star[RACE.table].sparkSession
    counts = dict(
        zip(
            warehouses,
            run_in_parallel(spark, _count_by_natural_keys, warehouses.values()),
        )
    )
    sum_exprs = [
        F.expr(f"sum(IF(warehouse = '{name}', count, 0)) AS {name}")
        for name in warehouses
    ]
    return (
        union_tagged(counts, "warehouse")
        .groupBy("fact", *(dim.id for dim in _SHARED_DIMENSIONS))
        .agg(*sum_exprs)
        .filter(F.least(*warehouses) != F.greatest(*warehouses))
    )


def _count_by_natural_keys(warehouse: Tables) -> DataFrame:
    """Count all facts by surrogate key, then look up natural keys with one join per dimension."""

    def select_keys(
        tables: tuple[str, ...], dimensions: tuple[Dimension, ...]
    ) -> DataFrame:
        fact_df = warehouse[
            next((table for table in tables if table in warehouse), tables[0])
        ]
        if SESSION_TYPE.key in fact_df.columns:
            fact_df = fact_df.filter(F.col(SESSION_TYPE.key) == GRAND_PRIX)
        return fact_df.select(*(dim.key for dim in dimensions))

    keys_df = union_tagged(
        {fact: select_keys(*spec) for fact, spec in _SHARED_FACTS.items()}, "fact"
    )
    counts = materialize(keys_df.groupBy(keys_df.columns).count())
    hot_keys = find_hot_keys([counts], [dim.key for dim in _SHARED_DIMENSIONS])
    for dim in _SHARED_DIMENSIONS:
        dim_df = disable_broadcast_if_large(warehouse[dim.table])
        dim_hot_keys = hot_keys.get(dim.key, ())
        counts = look_up_key(
            counts, dim_df, dim.key, [dim.id], OnMiss.NULL_KEY, hot=dim_hot_keys
        )
    return counts
