"""Shuffle exploded n-grams to the hash partitions of their count table and route the counts back.

A *node* is a bounded group of n-grams: initially those of a slab (a batch of documents), and finally a hash partition.
Each node pre-aggregates its n-grams and sends each one once with its count, so frequent n-grams cause no skew. All data
from one node to another is packed into one compressed row, costing about 4 bytes per n-gram instead of 20 for separate
rows, and responses carry only counts. To keep those rows large, a corpus with more partitions than the maximum fan-out
is routed in two or three hops, with counts summed at each hop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from askedbefore.llm.arrays import run_start_mask

MAX_FAN_OUT = 2048
# An n-gram's key is its partition id followed by this many hash bits. Partitions hold about a million n-grams
# regardless of corpus size, so about one lookup in a million collides with another n-gram.
FINGERPRINT_BITS = 40

REQUEST_SCHEMA = "node int, sender int, size long, grams binary, counts binary"
RESPONSE_SCHEMA = "node int, sender int, size long, counts binary"


@dataclass(frozen=True)
class RoutingPlan:
    """A plan for routing keys to ``fan_out ** hops`` partitions. Each hop resolves one digit of the partition id."""

    fan_out: int
    hops: int

    @classmethod
    def for_slabs(cls, n_slabs: int, max_fan_out: int = MAX_FAN_OUT) -> RoutingPlan:
        """Build a plan with at least one partition per slab and as few hops as possible."""
        hops = 1
        while max_fan_out**hops < n_slabs:
            hops += 1
        fan_out = math.floor(n_slabs ** (1 / hops))
        return cls(fan_out + (fan_out**hops < n_slabs), hops)

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.fan_out**self.hops

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert 64-bit hashes to keys in place."""
        hashes %= self.partitions << FINGERPRINT_BITS
        return hashes.view(np.int64)

    def send(
        self, node: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        """Build a node's request rows for the given 1-based ``hop``. ``keys`` must be distinct and ascending."""
        span = self.fan_out**hop
        targets = node // span * span + (keys >> FINGERPRINT_BITS) // (
            self.partitions // span
        )
        run_starts = np.flatnonzero(run_start_mask(targets))
        sizes = np.diff(run_starts, append=len(keys))
        runs = [slice(start, start + size) for start, size in zip(run_starts, sizes)]
        return pa.table(
            {
                "node": targets[run_starts].astype(np.int32),
                "sender": np.full(len(runs), node, np.int32),
                "size": sizes,
                "grams": pa.array(
                    [_pack(np.diff(keys[run], prepend=0)) for run in runs], pa.binary()
                ),
                "counts": pa.array([_pack(counts[run]) for run in runs], pa.binary()),
            }
        )

    def summed(self, requests: DataFrame, hop: int) -> DataFrame:
        """Sum the counts at each node and forward them. Repeating the last hop keeps them on the same node."""

        def sum_and_forward(key: tuple[pa.Scalar], node_requests: pa.Table) -> pa.Table:
            return self.send(key[0].as_py(), *sum_counts_by_key(node_requests), hop)

        return group_by_node(requests).applyInArrow(sum_and_forward, REQUEST_SCHEMA)

    def forward(self, initial_requests: DataFrame) -> list[DataFrame]:
        """Return the request rows for every hop, given those of the first hop."""
        hops = [initial_requests]
        while len(hops) < self.hops:
            hops.append(self.summed(hops[-1], len(hops) + 1))
        return hops


def route_responses(
    earlier_hops: Sequence[DataFrame], responses: DataFrame
) -> DataFrame:
    """Route the partitions' ``responses`` back through the earlier hops to the originating slabs."""

    def respond(node_requests: pa.Table, node_responses: pa.Table) -> pa.Table:
        return join(
            node_requests,
            sum_counts_by_key(node_requests)[0],
            unpack_response_counts(node_responses),
        )

    for requests in reversed(earlier_hops):
        responses = (
            group_by_node(requests)
            .cogroup(group_by_node(responses))
            .applyInArrow(respond, RESPONSE_SCHEMA)
        )
    return responses


def group_by_node(df: DataFrame) -> GroupedData:
    """Group by ``node``. Nodes are evenly sized, so they are assigned round-robin with no partition coalescing."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
    ).groupBy("node")


def sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in a node's requests, in ascending order, and their summed counts."""
    keys = _concat_arrays(map(np.cumsum, _unpack(requests, "grams")))
    counts = _concat_arrays(_unpack(requests, "counts"))
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def join(requests: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Left join a node's requests to a count table and build responses to their senders. Missing keys count as 0."""
    keys = np.append(keys, np.iinfo(np.int64).max)
    counts = np.append(counts, 0)
    packed_counts = []
    for lookup_keys in map(np.cumsum, _unpack(requests, "grams")):
        indices = np.searchsorted(keys, lookup_keys)
        packed_counts.append(
            _pack(np.where(keys[indices] == lookup_keys, counts[indices], 0))
        )
    responses = pa.table(
        {
            "node": requests["sender"],
            "sender": requests["node"],
            "size": requests["size"],
        }
    )
    return responses.append_column("counts", pa.array(packed_counts, pa.binary()))


def unpack_response_counts(responses: pa.Table) -> np.ndarray:
    """Return the counts for all keys a node requested, in key order."""
    return _concat_arrays(_unpack(responses.sort_by("sender"), "counts"))


def _concat_arrays(arrays) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so their leading zero bytes take almost no space."""
    return pa.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(table: pa.Table, column: str) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
        for packed, size in zip(table[column].to_pylist(), table["size"].to_pylist())
    ]
