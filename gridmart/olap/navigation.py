"""Cube navigation queries: member listings, drill-down, rankings and crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import flag
from gridmart.olap.cube import Cube
from gridmart.olap.model import Hierarchy
from gridmart.operators.groups import null_safe_join
from gridmart.operators.keys import UNKNOWN_LABEL
from gridmart.operators.ranking import rank_all, top_n
from gridmart.session import materialize

_HEADINGS_PER_STRIP = 1000


def query_all_members(
    cube: Cube, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per member of a dimension level; members without facts have null measures."""
    totals = cube.totals(attributes, measures)
    return null_safe_join(cube.members(attributes), totals, attributes, "left")


def query_non_empty_members(
    cube: Cube, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per member with at least one non-null measure."""
    return cube.totals(attributes, measures).dropna(how="all", subset=list(measures))


def drill_down(
    cube: Cube, hierarchy: Hierarchy, path: Sequence[object], measures: Sequence[str]
) -> DataFrame:
    """Return the sorted children of the member at ``path``, which starts at the top level."""
    child_attribute = hierarchy.attributes[len(path)]
    parent_slice = cube.slice(**dict(zip(hierarchy.attributes, path)))
    return query_all_members(parent_slice, [child_attribute], measures).orderBy(
        child_attribute
    )


def query_top_members(
    cube: Cube, attributes: Sequence[str], measures: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` members by the first measure, breaking ties by the attributes."""
    return top_n(
        cube.totals(attributes, measures), n, [F.desc(measures[0]), *attributes]
    )


def rank_members(
    cube: Cube, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Rank members with facts by the first measure descending, breaking ties by the attributes."""
    return rank_all(
        cube.totals(attributes, measures), [F.desc(measures[0]), *attributes]
    )


def query_with_unknown_member(
    cube: Cube, attribute: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate by a string attribute, labeling null as the Unknown member.

    ``is_unknown`` distinguishes that member from a real member with the same name.
    """
    return cube.totals([attribute], measures).select(
        F.coalesce(attribute, F.lit(UNKNOWN_LABEL)).alias(attribute),
        flag(F.isnull(attribute)).alias("is_unknown"),
        *measures,
    )


def grid(cube: Cube, rows: Sequence[str], column: str, measure: str) -> DataFrame:
    """Return a crosstab in long format, one row per cell; cells without facts are null.

    Includes every member of ``rows``, and the members of ``column`` that have facts. Column
    members are hashed into buckets of bounded size, and each row is joined to every bucket.
    """
    cells = materialize(cube.totals([*rows, column], [measure]))
    headings = cells.select(F.struct(column).alias("heading")).distinct()
    num_buckets = headings.count() // _HEADINGS_PER_STRIP + 1
    grouped_headings = headings.groupBy(
        F.pmod(F.hash("heading"), num_buckets).alias("_strip")
    )
    heading_buckets = materialize(
        grouped_headings.agg(F.collect_list("heading").alias("_headings"))
    )
    replicated_rows = cube.members(rows).selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS _strip"
    )
    dense_grid = replicated_rows.join(heading_buckets, "_strip").select(
        *rows, F.inline("_headings")
    )
    return null_safe_join(dense_grid, cells, [*rows, column], "left")


def crosstab(cube: Cube, rows: Sequence[str], column: str, measure: str) -> DataFrame:
    """Pivot ``grid`` to one column per member of ``column``, subject to Spark's pivot limit."""
    return (
        grid(cube, rows, column, measure)
        .groupBy(*rows)
        .pivot(column)
        .agg(F.max(measure))
    )
