"""Full cube processing: recompute and store all aggregates."""

from __future__ import annotations

from functools import partial

from gridmart.olap.cube import Cube
from gridmart.olap.model import CubeModel
from gridmart.quality.warehouse import find_key_errors
from gridmart.sources.store import TableStore
from gridmart.tables import LazyTables, Tables


class KeyIntegrityError(Exception):
    """Raised when null, duplicate or unmatched warehouse keys would produce incorrect totals."""


def process_cube(model: CubeModel, warehouse: Tables, target: TableStore) -> Cube:
    """Store each measure group at the grain of its dimensions and return a cube over the result.

    Only counts, sums, minima and maxima are stored, since they roll up to any coarser grain. The
    dimensions are also copied, so the cube remains queryable while the warehouse is reloaded.
    Nothing is written if key validation fails.
    """
    facts = [group.fact_table for group in model.groups]
    errors = find_key_errors(warehouse, list(model.attributes), facts).collect()
    if errors:
        messages = (
            f"{e.table_name}.{e.column_name}: {e.violations} {e.rule}" for e in errors
        )
        raise KeyIntegrityError("; ".join(sorted(messages)))

    cube = Cube(model, warehouse)
    aggregates = {
        group.aggregate_table: partial(cube.aggregates, group) for group in model.groups
    }
    dimensions = {d.table: partial(warehouse.get, d.table) for d in model.attributes}
    target.replace_all(LazyTables({**aggregates, **dimensions}))
    return Cube(model, target)
