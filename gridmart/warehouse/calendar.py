"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.dates import date_key, date_literal, date_parts
from gridmart.operators.changes import filter_new_rows
from gridmart.sources.store import TableStore
from gridmart.warehouse.dimensions import DATE

STAR_CALENDAR = (date(1950, 1, 1), date(2024, 12, 31))
HISTORY_CALENDAR = (date(1950, 1, 1), date(2030, 12, 31))


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build a date dimension with one row per day from ``start_date`` to ``end_date`` inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    full_date = F.date_add(date_literal(start_date), F.col("id").cast("int"))
    return _with_date_attributes(offsets.select(full_date.alias("full_date")))


def build_date_dimension_for_races(races: DataFrame) -> DataFrame:
    """Build a date dimension covering the full calendar years from the first race to the last."""
    years = races.agg(
        F.expr("sequence(year(min(race_date)), year(max(race_date))) AS years")
    )
    dates = years.select(F.explode("years").alias("year")).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS full_date"
    )
    return _with_date_attributes(dates)


def extend_calendar(warehouse: TableStore, dates: DataFrame) -> None:
    """Append the ``dates`` that are missing from the stored date dimension."""
    existing_dates = warehouse.get(DATE.table)
    missing_dates = filter_new_rows(dates, existing_dates, [DATE.key])
    if existing_dates is None or not missing_dates.isEmpty():
        warehouse.append(DATE.table, missing_dates)


def _with_date_attributes(dates: DataFrame) -> DataFrame:
    keyed_dates = dates.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed_dates.withColumns(date_parts("full_date"))
