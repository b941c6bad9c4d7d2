"""Entry points for running data quality checks on a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.quality import feed
from gridmart.sources.feed import read_feed, read_source


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate laps, pit stops, qualifying entries and standings in the feed."""
    return feed.find_duplicate_grains(read_feed(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values without a parent row, with the row count for each."""
    return feed.orphaned_ids(read_feed(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each not-null, maximum length and range rule."""
    return feed.check_column_rules(read_feed(spark, folder))


def check_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Find city, driver and team names that have more than one parent."""
    return feed.find_ambiguous_members(read_source(spark, folder))
