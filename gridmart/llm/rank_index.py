"""A learned index from the rank of a boundary in a text to its byte offset.

Offsets grow almost in proportion to ranks. A text's index is a chain of straight segments that
misses no boundary by more than seven bytes, and each boundary's residual in four bits. A text that
lies exactly on its segments, as the characters of an ASCII text do, needs no residuals.

The index is an ordinary column. Fitting it takes NumPy; looking it up takes built-in functions
only, so a table that stores it can be cut anew in every epoch without Python and without a scan
for boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.llm import arrays
from gridmart.llm.expressions import let, int_div

# The most that a signed half byte can correct either way.
MAX_ERROR = 7

# Segments are fitted to this many bytes at a time, however long a text is.
_BLOCK_BYTES = 1 << 18

_INDEX_SCHEMA = "ranks array<int>, offsets array<int>, residuals binary"


def _is_space(data: np.ndarray) -> np.ndarray:
    return np.isin(data, list(b" \t\n\v\f\r"))


# Whether a unit starts at a byte of UTF-8, given the byte before it. A word includes the white
# space after it, and a line its line feed.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda before, byte: byte & 0xC0 != 0x80,
    "word": lambda before, byte: _is_space(before) & ~_is_space(byte),
    "line": lambda before, byte: before == ord("\n"),
}


def build_boundary_index(text: Column, unit: str = "code_point") -> Column:
    """The index of the boundaries between the text's ``UNITS``, its start and end included.

    A struct of the segments' ends, as ``ranks`` and ``offsets``, and the packed ``residuals``.
    A null or empty text has the one boundary 0.
    """
    starts_unit = UNITS[unit]

    @F.arrow_udf(_INDEX_SCHEMA)
    def fit(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(
            texts, lambda chunk: _build_index_batch(chunk, starts_unit)
        )

    return fit(F.coalesce(text, F.lit("")))


def count_units(index: Column) -> Column:
    """The number of units in the text, which is the rank of its last boundary."""
    return F.element_at(index["ranks"], -1).cast("long")


def get_byte_offset(index: Column, rank: Column) -> Column:
    """The bytes in the first ``rank`` units: the segment's prediction plus the stored residual."""
    ranks, offsets = index["ranks"], index["offsets"]

    def predicted(segment: Column) -> Column:
        run = F.get(ranks, segment + 1) - ranks[segment]
        rise = F.get(offsets, segment + 1) - offsets[segment]
        climbed = int_div((rank - ranks[segment]).cast("long") * rise, run)
        return offsets[segment] + F.coalesce(climbed, F.lit(0))

    pair = F.hex(
        F.substr(index["residuals"], int_div(rank, 2).cast("int") + 1, F.lit(1))
    )
    digit = F.conv(
        F.substr(F.rpad(pair, 2, "0"), (rank % 2).cast("int") + 1, F.lit(1)), 16, 10
    )
    residual = (digit.cast("int") + 8) % 16 - 8
    return (
        let(F.size(F.filter(ranks, lambda end: end <= rank)) - 1, predicted) + residual
    )


def fit_segments(
    offsets: np.ndarray, knots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ranks at which segments meet, the given ``knots`` among them, and every residual.

    A segment is the chord between two boundaries. All that miss one by more than ``MAX_ERROR`` are
    halved at once, until none does.
    """
    residuals = np.zeros(len(offsets), np.int8)
    ends = np.stack([knots[:-1], knots[1:]])
    found = [knots]
    while ends.size:
        # Offsets are distinct, so a chord that rises by one byte per rank meets them all.
        first, last = ends[:, offsets[ends[1]] - offsets[ends[0]] > ends[1] - ends[0]]
        runs = last - first
        rises = offsets[last] - offsets[first]
        ranks = arrays.concat_ranges(first, runs)
        climbed = (ranks - first.repeat(runs)) * rises.repeat(runs) // runs.repeat(runs)
        errors = offsets[ranks] - offsets[first].repeat(runs) - climbed
        misses = (
            np.maximum.reduceat(np.abs(errors), arrays.sizes_to_bounds(runs)[:-1])
            > MAX_ERROR
        )
        residuals[ranks] = np.where(misses.repeat(runs), 0, errors)
        middle = (first + last)[misses] // 2
        ends = np.hstack([[first[misses], middle], [middle, last[misses]]])
        found.append(middle)
    return np.sort(np.concatenate(found)), residuals


def _build_index_batch(
    texts: pa.Array, starts_unit: Callable[..., np.ndarray]
) -> pa.StructArray:
    """Fit the texts as one run of bytes with a knot between any two, and deal the result out."""
    data, bounds = arrays.to_utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts_unit(data[:-1], data[1:])
    is_boundary[bounds] = True
    ranks, offsets, residuals = _fit_in_blocks(is_boundary, bounds)

    edges = np.searchsorted(offsets, bounds)
    counts = np.diff(edges) + 1
    own = arrays.concat_ranges(edges[:-1], counts)
    origins = edges[:-1].repeat(counts)

    def per_text(values: np.ndarray) -> pa.ListArray:
        from_origin = (values[own] - values[origins]).astype(np.int32)
        return pa.ListArray.from_arrays(arrays.sizes_to_bounds(counts), from_origin)

    columns = [
        per_text(ranks),
        per_text(offsets),
        _pack_residuals(residuals, ranks[edges]),
    ]
    return pa.StructArray.from_arrays(columns, names=["ranks", "offsets", "residuals"])


def _fit_in_blocks(is_boundary: np.ndarray, fixed: np.ndarray) -> list[np.ndarray]:
    """The knots' ranks and offsets, the ``fixed`` offsets among them, and the units' residuals."""
    size = len(is_boundary) - 1
    edges = {
        size,
        *(at + is_boundary[at:].argmax() for at in range(0, size, _BLOCK_BYTES)),
    }
    blocks, earlier = [], 0
    for start, end in pairwise(sorted(edges)):
        offsets = start + np.flatnonzero(is_boundary[start : end + 1])
        given = np.unique(np.searchsorted(offsets, fixed.clip(start, end)))
        knots, residuals = fit_segments(offsets, given)
        blocks.append((earlier + knots[:-1], offsets[knots[:-1]], residuals[:-1]))
        earlier += len(offsets) - 1
    blocks.append(([earlier], [size], np.empty(0, np.int8)))
    return [np.concatenate(parts) for parts in zip(*blocks)]


def _pack_residuals(residuals: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Each text's residuals, two to a byte in two's complement; no bytes if all are zero."""
    sizes = np.diff(bounds)
    halves = np.insert(residuals.view(np.uint8), bounds[1:][sizes % 2 == 1], 0)
    pairs = (halves[::2] << 4) | (halves[1::2] & 15)
    edges = arrays.sizes_to_bounds((sizes + 1) // 2)
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(pairs)]
    is_needed = np.maximum.reduceat(np.append(pairs, np.uint8(0)), edges[:-1]) > 0
    return pc.if_else(
        is_needed, pa.Array.from_buffers(pa.binary(), len(sizes), buffers), b""
    )
