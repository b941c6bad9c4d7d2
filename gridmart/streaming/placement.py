"""Assignment of races to the partitions of streaming tables.

Race ids are not chronological, but a batch typically covers the races of a few days plus some
late-arriving rows. Rows are therefore partitioned by race date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import materialize
from gridmart.streaming.partitioned import (
    PART,
    PartitionedTable,
    ScanBounds,
    id_bucket,
    compute_scan_bounds,
)

PERIODS = ("week", "month", "quarter", "year")
DEFAULT_PERIOD = "week"


class RacePartitioner:
    """Assigns each race a partition: its date truncated to ``period``, as yyyymmdd.

    Unknown and undated races are bucketed by id into negative partitions. A race's first assignment
    is persisted in ``folder`` and reused, so a late duplicate lands in the same partition as the
    original even if the race has since been added or rescheduled, or the period has changed.
    """

    def __init__(
        self, races: DataFrame, folder: str, period: str = DEFAULT_PERIOD
    ) -> None:
        if period not in PERIODS:
            raise ValueError(f"the period must be one of {', '.join(PERIODS)}")
        period_start = F.date_format(F.trunc("race_date", period), "yyyyMMdd").try_cast(
            "int"
        )
        self._calendar = races.select("race_id", period_start.alias("by_date"))
        self._record = PartitionedTable(races.sparkSession, folder, ["race_id"])

    def place(self, events: DataFrame, join_type: str) -> tuple[DataFrame, ScanBounds]:
        """Assign a ``part`` to each race in ``events``; return the assignments and scan bounds.

        ``join_type`` controls whether unknown races are kept (left) or dropped (inner).
        """
        race_ids = (
            events.select("race_id").distinct().withColumn(PART, id_bucket("race_id"))
        )
        id_bounds = compute_scan_bounds(race_ids, "race_id")
        races = race_ids.join(
            self._calendar.filter(id_bounds.around), "race_id", join_type
        )
        if self._record.exists():
            races = races.join(
                self._record.rows(id_bounds).drop(PART), "race_id", "left"
            )
        else:
            races = races.withColumn("place", F.lit(None).cast("int"))
        partition = F.coalesce("place", "by_date", -1 - F.col(PART)).alias("place")
        is_new = F.isnull("place").alias("is_new")
        assignments = materialize(races.select("race_id", PART, partition, is_new))

        has_new_race = dict(assignments.groupBy("place").agg(F.max("is_new")).collect())
        if any(has_new_race.values()):
            self._record.append(assignments.filter("is_new").drop("is_new"))
        race_partitions = assignments.select("race_id", F.col("place").alias(PART))
        return race_partitions, ScanBounds(set(has_new_race), id_bounds.around)
