"""Multi-stage shuffle of hashed word windows into buckets, using compressed batches (parcels).

One row per window would cost many times its ten-byte payload, so a chunk's windows for each bucket
are packed into a single row, called a parcel. The bucket count grows with the corpus, however, which
would shrink parcels to one window each. To avoid this, routing takes multiple hops that each resolve
one digit of the bucket ID, as in a butterfly network. Each hop merges parcels before repartitioning
them, and no intermediate bucket receives more data than a final bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from gridmart.llm import arrays
from gridmart.llm.arrays import Batches

PARCEL_SCHEMA = "bucket long, names binary, places binary, onward binary"

# Maximum number of parcels per chunk. Larger bucket counts require additional hops.
FAN_OUT = 4096


class Windows(NamedTuple):
    """Parallel arrays of each window's text ID, starting word offset and content hash."""

    text_nos: np.ndarray
    starts: np.ndarray
    names: np.ndarray

    @staticmethod
    def joined(parts: list[Windows]) -> Windows:
        return Windows(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray | slice) -> Windows:
        return Windows(*(column[indices] for column in self))


class Load(NamedTuple):
    """A batch of windows received by ``bucket``, with their remaining routing digits."""

    bucket: int
    windows: Windows
    onward: bytes


class ShuffleNetwork(NamedTuple):
    """A butterfly network that routes windows to ``fan_out ** hops`` buckets."""

    fan_out: int
    hops: int

    @staticmethod
    def reaching(min_buckets: int, max_fan_out: int = FAN_OUT) -> ShuffleNetwork:
        """Return the network with the fewest hops that covers at least ``min_buckets`` buckets."""
        hops = 1
        while max_fan_out**hops < min_buckets:
            hops += 1
        return ShuffleNetwork(
            min(math.ceil(min_buckets ** (1 / hops)), max_fan_out), hops
        )

    def send(
        self, windows: Windows, routing_hashes: np.ndarray, source_id: int
    ) -> pa.RecordBatch:
        """Build the first hop's parcels. Equal ``routing_hashes`` end up in the same bucket.

        ``source_id`` selects the intermediate buckets and must be stable across task retries.
        """
        stride = self.fan_out ** (self.hops - 1)
        return _pack_parcels(
            windows,
            routing_hashes % (stride * self.fan_out),
            stride,
            source_id % stride,
        )

    def delivered(self, parcels: DataFrame) -> GroupedData:
        """Route parcels through the remaining hops and group them by final bucket."""
        for remaining_hops in reversed(range(self.hops - 1)):
            parcels = parcels.groupBy("bucket").applyInArrow(
                self.relay(remaining_hops), PARCEL_SCHEMA
            )
        return parcels.groupBy("bucket")

    def relay(self, remaining_hops: int) -> Callable[[Batches], Batches]:
        """Build a function that repartitions an intermediate bucket by the next routing digit."""
        stride = self.fan_out**remaining_hops

        def forward_parcels(
            parcels: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket, windows, route_bytes in unpack_parcels(parcels):
                routes = np.frombuffer(
                    route_bytes, np.min_scalar_type(stride * self.fan_out)
                )
                resolved_prefix = bucket - bucket % (stride * self.fan_out)
                yield _pack_parcels(
                    windows, routes, stride, resolved_prefix + bucket % stride
                )

        return forward_parcels


def unpack_parcels(parcels: Batches, batch_size: int = 1_000_000) -> Iterator[Load]:
    """Decode one bucket's parcels into batches of roughly ``batch_size`` windows."""
    decompressor = zstandard.ZstdDecompressor()
    pending_windows = []
    pending_routes = []
    n_pending = 0
    for batch in parcels:
        for bucket, hash_bytes, position_bytes, route_bytes in zip(
            *batch.to_pydict().values()
        ):
            byte_planes = np.frombuffer(
                decompressor.decompress(position_bytes), np.uint8
            ).reshape(8, -1)
            text_ids, starts = (
                byte_planes.T.copy().view(np.int64).reshape(2, -1).cumsum(axis=1)
            )
            pending_windows.append(
                Windows(text_ids, starts, np.frombuffer(hash_bytes, np.uint64))
            )
            pending_routes.append(route_bytes)
            n_pending += len(starts)
            if n_pending >= batch_size:
                yield Load(
                    bucket, Windows.joined(pending_windows), b"".join(pending_routes)
                )
                pending_windows = []
                pending_routes = []
                n_pending = 0
    if pending_windows:
        yield Load(bucket, Windows.joined(pending_windows), b"".join(pending_routes))


def _pack_parcels(
    windows: Windows, routes: np.ndarray, stride: int, base_bucket: int
) -> pa.RecordBatch:
    """Pack one row per leading routing digit d, addressed to ``base_bucket + d * stride``.

    Positions are delta-encoded and split into byte planes, compressing to about two bytes each.
    """
    leading_digits = routes // stride
    leading_digits = leading_digits.astype(
        np.min_scalar_type(leading_digits.max(initial=0))
    )
    order = np.argsort(leading_digits, kind="stable")
    windows = windows.take(order)
    leading_digits = leading_digits[order]
    next_routes = (
        (routes[order] % stride).astype(np.min_scalar_type(stride))
        if stride > 1
        else np.empty(0)
    )
    offsets = arrays.find_run_bounds(leading_digits)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = {"names": [], "places": [], "onward": []}
    for start, end in pairwise(offsets):
        parcel = windows.take(slice(start, end))
        deltas = np.diff(np.stack([parcel.text_nos, parcel.starts]), prepend=0)
        byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
        payloads["names"].append(parcel.names.tobytes())
        payloads["places"].append(compressor.compress(byte_planes.tobytes()))
        payloads["onward"].append(next_routes[start:end].tobytes())
    next_buckets = base_bucket + leading_digits[offsets[:-1]].astype(np.int64) * stride
    columns = {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
    return pa.record_batch({"bucket": next_buckets, **columns})
