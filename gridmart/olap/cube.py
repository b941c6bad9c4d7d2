"""Cube queries that aggregate measures by attributes, using DataFrame joins and aggregations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.olap.model import CubeModel, Hierarchy, MeasureGroup, Summary
from gridmart.operators.aggregation import (
    Measure,
    aggregate,
    build_agg_exprs,
    get_rollup_measures,
    aggregate_fact,
)
from gridmart.operators.cleanse import union_all
from gridmart.operators.groups import null_safe_join
from gridmart.operators.keys import Dimension
from gridmart.tables import Tables

ALL_LEVEL = "all"

# Fallback sources for queries that no summary table can serve.
FACT = "fact"
AGGREGATE = "aggregate"


@dataclass(frozen=True, eq=False)
class Cube:
    """A cube model bound to tables and filtered by zero or more slices.

    Each measure group reads from the first of the ``summaries`` that can serve the query, using the
    accompanying dimensions in ``summary_tables``. It falls back to its aggregate table if
    ``tables`` has one, and otherwise to its fact table. In cells with fact rows, sums treat null
    as 0. In cells without fact rows, every measure is null.
    """

    model: CubeModel
    tables: Tables
    slices: tuple[tuple[str, Column], ...] = ()
    summaries: tuple[Summary, ...] = ()
    summary_tables: Tables = field(default_factory=dict)

    def slice(self, **members: object) -> Cube:
        """Filter one attribute (slice) or several (dice) to a single member each."""
        cube = self
        for attribute, member in members.items():
            cube = cube._narrowed(attribute, F.col(attribute).eqNullSafe(member))
        return cube

    def among(self, attribute: str, members: Iterable[object]) -> Cube:
        """Filter an attribute to the listed members."""
        return self._narrowed(attribute, F.col(attribute).isin(*members))

    def between(self, attribute: str, lower: object, upper: object) -> Cube:
        """Filter an attribute to an inclusive range of members."""
        return self._narrowed(attribute, F.col(attribute).between(lower, upper))

    def members(self, attributes: Sequence[str]) -> DataFrame:
        """Return distinct attribute values from one dimension, including those with no facts."""
        dimension = self.model.dimension_of(attributes[0])
        return self._sliced_members(dimension).select(*attributes).distinct()

    def totals(self, group_by: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Aggregate the measures for each combination of ``group_by`` values that has fact rows.

        Each fact table is aggregated before the results are combined, so none filters or fans out
        another. A fact table ignores dimensions it has no foreign key to: their slices do not apply
        to it, and its values repeat across their members.
        """
        stored_measures = self.model.stored_measures(measures)
        return self._presented(
            self._drill_across(group_by, stored_measures), group_by, measures
        )

    def served_from(
        self, group_by: Sequence[str], measures: Sequence[str]
    ) -> dict[str, str]:
        """Return the source each measure group reads for the equivalent ``totals`` query.

        A source is a summary name, ``AGGREGATE`` or ``FACT``.
        """
        stored_measures = self.model.stored_measures(measures)

        def resolve_source(group: MeasureGroup) -> str:
            if summary := self._summary_for(
                group, group_by, stored_measures.keys() & group.measures.keys()
            ):
                return summary.name
            return AGGREGATE if group.aggregate_table in self.tables else FACT

        return {
            group.name: resolve_source(group)
            for group in self._groups_of(stored_measures)
        }

    def rollup(
        self, hierarchies: Mapping[str, Hierarchy], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate the measures at every combination of hierarchy levels, including totals.

        Each key of ``hierarchies`` names the output column for that hierarchy's level, which
        distinguishes a total from a null member. Only leaf cells are computed from the facts; all
        other cells are rolled up from them.
        """
        leaf_attributes = [
            name for hierarchy in hierarchies.values() for name in hierarchy.attributes
        ]
        stored_measures = self.model.stored_measures(measures)
        for group in self._groups_of(stored_measures):
            if self._related(group, leaf_attributes) != leaf_attributes:
                raise ValueError(
                    f"{group.fact_table} can't be rolled up by all of {leaf_attributes}"
                )

        hierarchy_prefixes = [
            [hierarchy.attributes[:depth] for depth in range(len(hierarchy.levels) + 1)]
            for hierarchy in hierarchies.values()
        ]
        grouping_sets = [
            list(chain(*combination)) for combination in product(*hierarchy_prefixes)
        ]
        level_columns = [
            _get_grouping_level(hierarchy).alias(name)
            for name, hierarchy in hierarchies.items()
        ]
        cells_df = (
            self._drill_across(leaf_attributes, stored_measures)
            .groupingSets(grouping_sets, *leaf_attributes)
            .agg(*level_columns, *build_agg_exprs(get_rollup_measures(stored_measures)))
        )
        return self._presented(cells_df, [*hierarchies, *leaf_attributes], measures)

    def aggregates(self, group: MeasureGroup) -> DataFrame:
        """Return a group's stored measures at the grain of its dimensions, ignoring slices."""
        if group.aggregate_table in self.tables:
            return self.tables[group.aggregate_table]
        return aggregate(
            self.tables[group.fact_table], self.model.grain(group), group.measures
        )

    def _narrowed(self, attribute: str, condition: Column) -> Cube:
        self.model.dimension_of(attribute)
        return replace(self, slices=(*self.slices, (attribute, condition)))

    def _sliced(self, df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        for attribute, condition in self.slices:
            if attribute in attributes:
                df = df.filter(condition)
        return df

    def _sliced_members(self, dimension: Dimension) -> DataFrame:
        columns = self.model.attributes[dimension]
        select_exprs = [
            f"{column} AS {attribute}" for attribute, column in columns.items()
        ]
        return self._sliced(
            self.tables[dimension.table].selectExpr(dimension.key, *select_exprs),
            columns,
        )

    def _groups_of(self, measures: Mapping[str, Measure]) -> list[MeasureGroup]:
        return [
            group
            for group in self.model.groups
            if measures.keys() & group.measures.keys()
        ]

    def _related(self, group: MeasureGroup, attributes: Sequence[str]) -> list[str]:
        return [
            name
            for name in attributes
            if self.model.dimension_of(name) in group.dimensions
        ]

    def _drill_across(
        self, group_by: Sequence[str], measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Combine facts at the ``group_by`` grain into one row per cell, then join coarser ones."""
        full_grain, coarser_grain = [], []
        for group in self._groups_of(measures):
            related_attributes = self._related(group, group_by)
            group_measures = {
                name: m for name, m in measures.items() if name in group.measures
            }
            totals_df = self._group_totals(group, related_attributes, group_measures)
            (
                full_grain
                if len(related_attributes) == len(group_by)
                else coarser_grain
            ).append((totals_df, related_attributes, group_measures))
        if not full_grain:
            raise ValueError(
                f"none of {list(measures)} can be split by all of {list(group_by)}"
            )

        cells_df = union_all(totals_df for totals_df, _, _ in full_grain)
        if len(full_grain) > 1:
            full_grain_measures = {
                name: m for name, m in measures.items() if name in cells_df.columns
            }
            cells_df = aggregate(
                cells_df, group_by, get_rollup_measures(full_grain_measures)
            )
        for totals_df, related_attributes, group_measures in coarser_grain:
            if related_attributes:
                cells_df = null_safe_join(
                    cells_df, totals_df, related_attributes, "left"
                )
            else:
                cells_df = cells_df.withColumns(
                    {name: totals_df.select(name).scalar() for name in group_measures}
                )
        return cells_df

    def _summary_for(
        self, group: MeasureGroup, group_by: Sequence[str], measures: Collection[str]
    ) -> Summary | None:
        required_attributes = self._related(
            group, [*group_by, *(attribute for attribute, _ in self.slices)]
        )
        return next(
            (
                s
                for s in self.summaries
                if self.model.serves(s, required_attributes, measures)
            ),
            None,
        )

    def _group_totals(
        self,
        group: MeasureGroup,
        group_by: Sequence[str],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        if summary := self._summary_for(group, group_by, measures):
            summary_cube = replace(self, tables=self.summary_tables)
            return summary_cube._totals_of(
                group,
                summary.table,
                summary.by,
                group_by,
                get_rollup_measures(measures),
            )
        grain = self.model.grain(group)
        if group.aggregate_table in self.tables:
            return self._totals_of(
                group,
                group.aggregate_table,
                grain,
                group_by,
                get_rollup_measures(measures),
            )
        return self._totals_of(group, group.fact_table, grain, group_by, measures)

    def _totals_of(
        self,
        group: MeasureGroup,
        table_name: str,
        grain: Sequence[str],
        group_by: Sequence[str],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        """Aggregate a table, joining dimensions for attributes that are not in its ``grain``."""
        source_df = self._sliced(self.tables[table_name], grain)
        lookup_attributes = {
            *group_by,
            *(attribute for attribute, _ in self.slices),
        }.difference(grain)
        groupings: list[str | DataFrame] = [name for name in group_by if name in grain]
        for dimension in group.dimensions:
            dimension_attributes = lookup_attributes.intersection(
                self.model.attributes[dimension]
            )
            if not dimension_attributes:
                continue
            group_cols = [name for name in group_by if name in dimension_attributes]
            dimension_df = self._sliced_members(dimension).selectExpr(
                dimension.key, *group_cols
            )
            if dimension in self.model.small_dimensions:
                source_df = source_df.join(dimension_df, dimension.key)
                groupings += group_cols
            else:
                groupings.append(dimension_df)

        sum_cols = [name for name in measures if group.measures[name].function == "sum"]
        return aggregate_fact(source_df, groupings, measures).fillna(0, subset=sum_cols)

    def _presented(
        self, cells_df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        def build_measure_expr(name: str) -> Column:
            if name in self.model.ratios:
                return self.model.ratios[name].value()
            column = F.col(name)
            return (
                column.cast(self.model.types[name])
                if name in self.model.types
                else column
            )

        return cells_df.select(
            *group_by, *[build_measure_expr(name).alias(name) for name in measures]
        )


def _get_grouping_level(hierarchy: Hierarchy) -> Column:
    """Return the name of the lowest hierarchy level in each row's grouping set."""
    lowest_first = reversed(hierarchy.levels.items())
    level_exprs = [
        F.when(F.grouping(attribute) == 0, level) for level, attribute in lowest_first
    ]
    return F.coalesce(*level_exprs, F.lit(ALL_LEVEL))
