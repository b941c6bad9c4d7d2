"""Cube summary tables at chosen grains, each rolled up from the smallest summary that covers it.

The summaries form a lattice (Harinarayan et al., 1996). Only the finest-grained ones scan the
facts, so adding a coarser summary is very cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace

from gridmart.olap.cube import Cube
from gridmart.olap.model import CubeModel, Summary
from gridmart.operators.checks import RowCountObserver
from gridmart.sources.store import TableStore
from gridmart.tables import Tables, create_small_df

SUMMARIES_TABLE = "cube_summaries"

_SCHEMA = (
    "group_name string, name string, grain array<string>, measures array<string>, "
    "row_count bigint, computed_from string"
)


def store_summaries(
    model: CubeModel,
    warehouse: Tables,
    summaries: Sequence[Summary],
    target: TableStore,
) -> Cube:
    """Replace the summary tables in ``target`` and return a cube that queries them.

    ``warehouse`` holds facts or a processed cube. Ratios are stored as their component measures.
    Dimensions that the summaries reference by key are also copied. Everything is published
    atomically, including the ``cube_summaries`` catalog of each summary's row count and parent.
    """
    pending = [model.as_stored(summary) for summary in summaries]
    if len({summary.table for summary in pending}) < len(pending):
        raise ValueError("the summaries of a measure group need distinct names")
    dim_tables = [
        d.table
        for d in model.attributes
        if any(d.key in summary.by for summary in pending)
    ]

    def is_finer(candidate: Summary, other: Summary) -> bool:
        covers_other = model.serves(candidate, other.by, other.measures)
        return covers_other and not model.serves(
            other, candidate.by, candidate.measures
        )

    row_counts: dict[Summary, int] = {}
    catalog_rows = []
    with target.reload() as staging:
        staging.replace_all(warehouse, dim_tables)
        cube = Cube(model, warehouse, summary_tables=staging)
        while pending:
            finest = [
                s for s in pending if not any(is_finer(other, s) for other in pending)
            ]
            observer = RowCountObserver()
            staging.replace_all(
                {
                    s.table: observer.counting(s.table, cube.totals(s.by, s.measures))
                    for s in finest
                }
            )
            for summary in finest:
                pending.remove(summary)
                row_counts[summary] = observer.totals()[summary.table]
                (parent_table,) = cube.served_from(
                    summary.by, summary.measures
                ).values()
                catalog_rows.append(
                    (*astuple(summary), row_counts[summary], parent_table)
                )
            cube = replace(cube, summaries=_sort_by_size(row_counts))
        staging.replace(
            SUMMARIES_TABLE,
            create_small_df(target.spark, catalog_rows, _SCHEMA).coalesce(1),
        )
    return cube


def read_summarized_cube(
    model: CubeModel, warehouse: Tables, store: TableStore
) -> Cube:
    """Return a cube over stored summaries, falling back to ``warehouse`` if none covers a query."""
    snapshot = store.pinned()
    row_counts = {
        Summary(
            row.group_name, row.name, tuple(row.grain), tuple(row.measures)
        ): row.row_count
        for row in snapshot[SUMMARIES_TABLE].collect()
    }
    return Cube(
        model, warehouse, summaries=_sort_by_size(row_counts), summary_tables=snapshot
    )


def _sort_by_size(row_counts: dict[Summary, int]) -> tuple[Summary, ...]:
    return tuple(
        sorted(
            row_counts,
            key=lambda summary: (row_counts[summary], len(summary.by), summary.name),
        )
    )
