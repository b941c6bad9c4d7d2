"""Constraints that constellation fact rows must satisfy to be published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.groups import aggregate_for_skew_join
from gridmart.session import materialize

BAD_KEY = "bad_key"
NULL_VALUE = "null_value"
DUPLICATE = "repeated"

# Violation types, in evaluation order.
FAULTS = (BAD_KEY, NULL_VALUE, DUPLICATE)


@dataclass(frozen=True)
class Constraints:
    """Not-null constraints on ``keys`` and ``values``, with optional uniqueness on ``grain``.

    Among otherwise valid rows with the same ``grain``, only the lowest ``row_id`` passes.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    grain: tuple[str, ...] = ()
    row_id: str | None = None

    def with_fault(self, fact_df: DataFrame) -> DataFrame:
        """Add a ``fault`` column with each row's first violation, or null if the row is valid."""
        fault = F.when(_any_null(self.keys), BAD_KEY).when(
            _any_null(self.values), NULL_VALUE
        )
        flagged_df = fact_df.withColumn("fault", fault)
        if not self.grain:
            return flagged_df
        flagged_df = materialize(flagged_df)
        valid_df = flagged_df.filter("fault IS NULL")
        grain_stats = aggregate_for_skew_join(
            valid_df, self.grain, first_id=f"min({self.row_id})", holders="count(*)"
        )
        # Duplicate keys are rare. Materialize them so a broadcast join can avoid shuffling the fact.
        duplicate_keys = materialize(grain_stats.filter("holders > 1").drop("holders"))
        joined_df = valid_df.join(duplicate_keys, list(self.grain), "left")
        duplicate_fault = F.when(F.col(self.row_id) > F.col("first_id"), DUPLICATE)
        checked_df = joined_df.withColumn("fault", duplicate_fault).drop("first_id")
        return flagged_df.filter("fault IS NOT NULL").unionByName(checked_df)


_RACE_KEYS = ("date_key", "race_key")
_ENTRY_KEYS = (*_RACE_KEYS, "circuit_key", "driver_key")
_STANDING_COLUMNS = ("standing_position", "cumulative_points", "cumulative_wins")

CONSTRAINTS = {
    "fact_result": Constraints(
        (*_ENTRY_KEYS, "constructor_key", "status_key"),
        ("position_order", "points", "laps"),
    ),
    "fact_qualifying": Constraints(
        (*_ENTRY_KEYS, "constructor_key"),
        ("quali_position",),
        ("race_key", "driver_key"),
        "qualify_id",
    ),
    "fact_lap_time": Constraints(_ENTRY_KEYS, ("lap", "time_ms")),
    "fact_pit_stop": Constraints(_ENTRY_KEYS, ("lap",)),
    "fact_driver_standing": Constraints(
        (*_RACE_KEYS, "driver_key"),
        _STANDING_COLUMNS,
        ("race_key", "driver_key"),
        "standing_id",
    ),
    "fact_constructor_standing": Constraints(
        (*_RACE_KEYS, "constructor_key"),
        _STANDING_COLUMNS,
        ("race_key", "constructor_key"),
        "standing_id",
    ),
}


def _any_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))
