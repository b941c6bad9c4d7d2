"""Cube model definitions: dimensions, hierarchies and measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.operators.aggregation import Measure
from gridmart.operators.keys import Dimension


@dataclass(frozen=True)
class Hierarchy:
    """Top-down levels, each mapped to the attribute that identifies a member within its parent."""

    levels: Mapping[str, str]

    @property
    def attributes(self) -> list[str]:
        return list(self.levels.values())

    def down_to(self, level: str) -> Hierarchy:
        """Return this hierarchy without the levels below ``level``."""
        depth = list(self.levels).index(level) + 1
        return Hierarchy(dict(list(self.levels.items())[:depth]))


@dataclass(frozen=True)
class Ratio:
    """A calculated measure: the ratio of two stored measures, divided by ``unit``.

    Ratios are non-additive, so they are computed last, from each cell's totals.
    """

    numerator: str
    denominator: str
    unit: int = 1

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator) / self.unit


@dataclass(frozen=True)
class MeasureGroup:
    """The stored measures of one fact table, and the dimensions it references."""

    name: str
    dimensions: tuple[Dimension, ...]
    measures: Mapping[str, Measure]

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    @property
    def aggregate_table(self) -> str:
        return f"agg_{self.name}"


@dataclass(frozen=True)
class Summary:
    """A summary table of ``measures`` from the named measure ``group``, at the grain ``by``.

    A dimension key in ``by`` covers all attributes of that dimension.
    """

    group: str
    name: str
    by: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"summary_{self.group}_{self.name}"


@dataclass(frozen=True)
class CubeModel:
    """The queryable attributes and measures of a cube. Their names are unique within the model.

    ``attributes`` maps each dimension's attribute names to its columns. ``fact_attributes`` are
    denormalized into every fact table, so they need no join. ``small_dimensions`` don't grow with
    the facts, so facts are joined to them without pre-aggregation. ``types`` pins the SQL type
    of measures that would otherwise widen with every aggregation step.
    """

    attributes: Mapping[Dimension, Mapping[str, str]]
    groups: tuple[MeasureGroup, ...]
    ratios: Mapping[str, Ratio] = field(default_factory=dict)
    fact_attributes: tuple[str, ...] = ()
    small_dimensions: tuple[Dimension, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    def dimension_of(self, attribute: str) -> Dimension:
        for dimension, columns in self.attributes.items():
            if attribute in columns or attribute == dimension.key:
                return dimension
        raise ValueError(f"the cube has no attribute {attribute}")

    def stored_measures(self, names: Sequence[str]) -> dict[str, Measure]:
        """Resolve ``names`` to stored measures, expanding ratios to numerator and denominator."""
        available = {
            name: m for group in self.groups for name, m in group.measures.items()
        }
        required = []
        for name in names:
            if name in self.ratios:
                required += [self.ratios[name].numerator, self.ratios[name].denominator]
            elif name in available:
                required.append(name)
            else:
                raise ValueError(f"the cube has no measure {name}")
        return {name: available[name] for name in required}

    def grain(self, group: MeasureGroup) -> list[str]:
        """Return the grain columns of the group's aggregate table."""
        return [
            *self.fact_attributes,
            *(dimension.key for dimension in group.dimensions),
        ]

    def as_stored(self, summary: Summary) -> Summary:
        """Validate the summary against its measure group and expand ratios to stored measures."""
        measures = tuple(self.stored_measures(summary.measures))
        group = next(
            (group for group in self.groups if group.name == summary.group), None
        )
        if not group or not measures or not group.measures.keys() >= set(measures):
            raise ValueError(
                f"{summary.table} needs measures, and only those of its own group"
            )
        if unrelated := [
            a for a in summary.by if self.dimension_of(a) not in group.dimensions
        ]:
            raise ValueError(f"{group.fact_table} can't be summarized by {unrelated}")
        return replace(summary, by=tuple(summary.by), measures=measures)

    def serves(
        self, summary: Summary, attributes: Iterable[str], measures: Iterable[str]
    ) -> bool:
        """Return whether the summary has these stored measures at a grain covering ``attributes``."""
        return set(measures) <= set(summary.measures) and all(
            name in summary.by or self.dimension_of(name).key in summary.by
            for name in attributes
        )
