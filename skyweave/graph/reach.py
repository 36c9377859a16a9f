"""Estimate the k-hop neighbourhood size of each vertex with HyperLogLog (Boldi et al., "HyperANF", 2011).

Each vertex holds a sketch of its reachable set and merges the sketches of its successors. In a large graph, most of a
sketch comes from a few hubs, so it references those hubs and stores only the registers that exceed theirs. A sketch is
shuffled once per block of vertices that needs it, rather than once per edge.

A coupon packs 26 bits of a vertex's hash above a 6-bit rank. Its leading bits are the register index.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    shiftright,
)

from skyweave.graph.blocks import (
    block_count,
    block_of,
    distinct,
    map_blocks,
    pack,
    unpack,
)
from skyweave.graph.edges import get_vertices, add_self_loops
from skyweave.operators.arrays import Columns, map_partitions
from skyweave.operators.joins import fan_out_join
from skyweave.operators.rows import count_by, top_n
from skyweave.storage.scratch import materialize, snapshot

_HUB_BITS = 64
# Sketches with up to this many vertices stay sparse (one coupon per vertex), so they are counted, not estimated.
_MAX_SPARSE_ENTRIES = 192
_REGISTERS_PER_BLOCK = 1 << 26
_CHUNK_SIZE = 1 << 19
_MESSAGE_SCHEMA = "block int, kind int, packed binary"
_EDGES, _COUNTS, _SKETCHES = range(3)


def estimate_reach(edges: DataFrame, hops: int, precision: int) -> DataFrame:
    """Return ``id`` and ``within_1`` to ``within_<hops>``: the number of other vertices reachable in that many hops.

    Counts beyond one hop are estimates. ``edges`` must be distinct and have no self-loops. Each sketch has
    ``2 ** precision`` registers.
    """
    edge_snapshot = snapshot(edges.select("src", "dst"))
    ids = snapshot(get_vertices(edge_snapshot.rows))
    if ids.size << precision <= _REGISTERS_PER_BLOCK:
        return _estimate_with_builtin_sketches(edges, hops, precision)
    degrees = materialize(
        count_by(edge_snapshot.rows, ["src"], "within_1").withColumnRenamed("src", "id")
    )
    n_blocks = math.ceil((ids.size << precision) / _REGISTERS_PER_BLOCK)
    n_blocks = max(n_blocks, block_count(edges.sparkSession, edge_snapshot.size))
    low_bits = "(xxhash64(dst) & (shiftleft(1L, 37) - 1) | shiftleft(1L, 37))"
    coupon = expr(
        f"shiftrightunsigned(xxhash64(dst), 38) * 64 + bit_count({low_bits} ^ ({low_bits} - 1))"
    )
    steps = add_self_loops(edge_snapshot.rows, ids.rows).withColumns(
        {"coupon": coupon, "peer": block_of("src", n_blocks)}
    )
    hubs = _Hubs.of(steps, degrees, precision)

    routing_tables = materialize(
        map_blocks(steps, "dst", n_blocks, _MESSAGE_SCHEMA, _build_routing_table)
    )
    hop_output = map_partitions(routing_tables, _MESSAGE_SCHEMA, _start)
    for hop in range(1, hops + 1):
        hop_input = (
            routing_tables.unionByName(hop_output)
            .repartitionById(n_blocks, "block")
            .sortWithinPartitions("kind")
        )
        schema = "id bigint, counts array<bigint>" if hop == hops else _MESSAGE_SCHEMA
        hop_output = map_partitions(
            hop_input, schema, partial(_process_hop, hubs, hop == hops)
        )
    reach = degrees.join(hop_output, "id")
    for hop in range(2, hops + 1):
        reach = reach.withColumn(
            f"within_{hop}", greatest(col("counts")[hop - 1] - 1, f"within_{hop - 1}")
        )
    return reach.drop("counts")


def _estimate_with_builtin_sketches(
    edges: DataFrame, hops: int, precision: int
) -> DataFrame:
    """Estimate reach with Spark's HLL functions, for graphs small enough that each task can shuffle every sketch."""
    steps = materialize(add_self_loops(edges, get_vertices(edges)))
    sketches = materialize(
        steps.groupBy("src").agg(hll_sketch_agg("dst", precision).alias("sketch"))
    )
    reach = count_by(steps.filter("src <> dst"), ["src"], "within_1")
    for hop in range(2, hops + 1):
        successors = fan_out_join(
            steps, sketches.withColumnRenamed("src", "dst"), "dst", spread_by=["src"]
        )
        sketches = materialize(
            successors.groupBy("src").agg(hll_union_agg("sketch").alias("sketch"))
        )
        estimate = greatest(hll_sketch_estimate("sketch") - 1, f"within_{hop - 1}")
        reach = reach.join(sketches, "src").select(
            *reach.columns, estimate.alias(f"within_{hop}")
        )
    return reach.withColumnRenamed("src", "id")


class _Sketches(NamedTuple):
    """A batch of sketches, each with a hub bitmask, a sparse-mode flag (``listed``) and offsets to sorted coupons."""

    hubs: np.ndarray
    listed: np.ndarray
    bounds: np.ndarray
    coupons: np.ndarray

    def take(self, indices: np.ndarray) -> "_Sketches":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        bounds = np.append(0, sizes.cumsum())
        coupon_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[indices] - bounds[:-1], sizes
        )
        return _Sketches(
            self.hubs[indices],
            self.listed[indices],
            bounds,
            self.coupons[coupon_indices],
        )

    def compressed(self) -> list[np.ndarray]:
        """Delta-encode the hashes and compress by byte plane, which works well because ranks and deltas are small."""
        delta_bytes = (
            np.diff(self.coupons >> 6, prepend=np.uint32(0))
            .view(np.uint8)
            .reshape(-1, 4)
        )
        planes = (
            pa.compress(plane.tobytes(), "zstd")
            for plane in (self.coupons.astype(np.uint8) & 63, *delta_bytes.T)
        )
        return [
            self.hubs,
            self.listed,
            np.diff(self.bounds),
            *(np.frombuffer(plane, np.uint8) for plane in planes),
        ]

    @classmethod
    def restored(
        cls,
        hubs: np.ndarray,
        is_sparse: np.ndarray,
        sizes: np.ndarray,
        *planes: np.ndarray,
    ) -> "_Sketches":
        ranks, *delta_planes = (
            np.frombuffer(pa.decompress(plane, sizes.sum(), "zstd"), np.uint8)
            for plane in planes
        )
        hashes = np.column_stack(delta_planes).view(np.uint32).cumsum(dtype=np.uint32)
        return cls(hubs, is_sparse, np.append(0, sizes.cumsum()), hashes << 6 | ranks)


@dataclass(frozen=True)
class _Hubs:
    """The highest out-degree vertices and their successors' registers. Hub choice affects cost, never estimates."""

    ids: list[int]
    registers: np.ndarray
    precision: int

    @classmethod
    def of(cls, steps: DataFrame, degrees: DataFrame, precision: int) -> "_Hubs":
        top_vertices = top_n(
            degrees.filter(col("within_1") > _MAX_SPARSE_ENTRIES),
            [desc("within_1"), "id"],
            _HUB_BITS,
        )
        ids = sorted(row.id for row in top_vertices.collect())
        by_register = steps.filter(col("src").isin(ids)).groupBy(
            "src", shiftright("coupon", 32 - precision)
        )
        hub, register, rank = (
            column.to_numpy()
            for column in by_register.agg(expr("max(coupon % 64)")).toArrow()
        )
        registers = np.zeros((len(ids), 1 << precision), np.uint8)
        registers[np.searchsorted(ids, hub), register] = rank
        return cls(ids, registers, precision)

    def behind(self, hub_masks: np.ndarray) -> np.ndarray:
        """Return the merged registers of the hubs in each bitmask."""
        merged = np.zeros((len(hub_masks), 1 << self.precision), np.uint8)
        for bit, registers in enumerate(self.registers):
            rows_with_hub = np.flatnonzero(hub_masks >> bit & 1)
            merged[rows_with_hub] = np.maximum(merged[rows_with_hub], registers)
        return merged


class _SketchAccumulator:
    """Accumulates the union of the sketches received by each vertex in a block."""

    def __init__(self, ids: np.ndarray, hubs: _Hubs) -> None:
        self._ids, self._hubs = ids, hubs
        self._registers = np.zeros((len(ids), 1 << hubs.precision), np.uint8)
        self._hub_sets = np.zeros(len(ids), np.uint64)
        for bit, hub in enumerate(hubs.ids):
            self._hub_sets[ids == hub] = 1 << bit
        self._listed = self._hub_sets == 0
        self._members = [np.empty(0, np.int64)]
        self._n_unsorted = 0

    def add(
        self, receivers: np.ndarray, senders: np.ndarray, sketches: _Sketches
    ) -> None:
        """Merge each sender's sketch into the corresponding receiver's sketch."""
        rows = self._ids.searchsorted(receivers)
        end_offsets = np.diff(sketches.bounds)[senders].cumsum()
        np.bitwise_or.at(self._hub_sets, rows, sketches.hubs[senders])
        self._listed[rows[~sketches.listed[senders]]] = False
        for edge_indices in np.split(
            np.arange(len(rows)),
            np.flatnonzero(np.diff(end_offsets // _CHUNK_SIZE)) + 1,
        ):
            incoming = sketches.take(senders[edge_indices])
            sizes = np.diff(incoming.bounds)
            keys = np.repeat(rows[edge_indices] << 32, sizes) | incoming.coupons
            np.maximum.at(
                self._registers.ravel(),
                keys >> 32 - self._hubs.precision,
                keys.astype(np.uint8) & 63,
            )
            self._members.append(
                keys[np.repeat(self._listed[rows[edge_indices]], sizes)]
            )
            self._n_unsorted += len(self._members[-1])
            if self._n_unsorted > _CHUNK_SIZE + len(self._members[0]):
                self._tidy()

    def counts(self) -> np.ndarray:
        """Return each union's cardinality: counted if sparse, otherwise from the estimator of Ertl (2017)."""
        self._tidy()
        n_registers = self._registers.shape[1]
        estimates = []
        powers = np.append(0, 0.5 ** np.arange(1, 64))
        for rows in self._slices():
            registers = np.maximum(
                self._registers[rows], self._hubs.behind(self._hub_sets[rows])
            )
            zero_fraction = (registers == 0).mean(axis=1)
            sigma = zero_fraction + sum(
                zero_fraction ** (2.0**k) * 2.0 ** (k - 1)
                for k in range(1, self._hubs.precision + 6)
            )
            estimates.append(
                n_registers**2
                / math.log(4)
                / (n_registers * sigma + powers[registers].sum(axis=1))
            )
        sparse_counts = np.bincount(self._members[0] >> 32, minlength=len(self._ids))
        return np.where(
            self._listed,
            sparse_counts,
            np.rint(np.concatenate(estimates)).astype(np.int64),
        )

    def sketches(self) -> _Sketches:
        """Return the merged sketches, encoded for the next hop."""
        self._tidy()
        members, sizes, coupons = self._members[0], [], []
        for rows in self._slices():
            registers = self._registers[rows]
            residual_indices = np.flatnonzero(
                (registers > self._hubs.behind(self._hub_sets[rows]))
                & ~self._listed[rows, None]
            )
            sparse_keys = members[
                slice(*members.searchsorted([rows.start << 32, rows.stop << 32]))
            ] - (rows.start << 32)
            keys = np.sort(
                np.append(
                    residual_indices << 32 - self._hubs.precision
                    | registers.take(residual_indices),
                    sparse_keys,
                ),
                kind="stable",
            )
            sizes.append(np.bincount(keys >> 32, minlength=len(registers)))
            coupons.append(keys.astype(np.uint32))
        bounds = np.append(0, np.concatenate(sizes).cumsum())
        return _Sketches(self._hub_sets, self._listed, bounds, np.concatenate(coupons))

    def _slices(self) -> list[slice]:
        n_rows = max(1, _CHUNK_SIZE >> self._hubs.precision)
        return [
            slice(start, start + n_rows) for start in range(0, len(self._ids), n_rows)
        ]

    def _tidy(self) -> None:
        members = distinct(np.concatenate(self._members))
        self._listed &= (
            np.bincount(members >> 32, minlength=len(self._ids)) <= _MAX_SPARSE_ENTRIES
        )
        self._members, self._n_unsorted = [members[self._listed[members >> 32]]], 0


def _build_message(block: int, kind: int, arrays: Iterable[np.ndarray]) -> Columns:
    return {"block": [block], "kind": [kind], "packed": [pack(arrays)]}


def _build_routing_table(number: int, steps: dict[str, np.ndarray]) -> Columns:
    """Pack a block's vertex ids, their coupons and their incoming edges, sorted by source block."""
    ids, first_indices, senders = np.unique(
        steps["dst"], return_index=True, return_inverse=True
    )
    order = np.lexsort((steps["src"], steps["peer"]))
    edges = steps["peer"][order], steps["src"][order], senders[order].astype(np.int32)
    return _build_message(
        number, _EDGES, [ids, steps["coupon"][first_indices].astype(np.uint32), *edges]
    )


def _send_sketches(
    sketches: _Sketches, peers: np.ndarray, receivers: np.ndarray, senders: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(np.flatnonzero(np.diff(peers, prepend=-1, append=-1))):
        unique_senders, sender_indices = np.unique(
            senders[start:end], return_inverse=True
        )
        arrays = (
            receivers[start:end],
            sender_indices.astype(np.int32),
            *sketches.take(unique_senders).compressed(),
        )
        yield _build_message(peers[start], _SKETCHES, arrays)


def _start(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids, coupons, *edges = unpack(row["packed"])
        initial_sketches = _Sketches(
            np.zeros(len(ids), np.uint64),
            np.ones(len(ids), bool),
            np.arange(len(ids) + 1),
            coupons,
        )
        yield _build_message(row["block"], _COUNTS, [])
        yield from _send_sketches(initial_sketches, *edges)


def _process_hop(
    hubs: _Hubs, last: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge a block's incoming sketches and emit messages for the next hop, or all counts on the last hop.

    Rows must arrive in order: the block's routing table, its counts from earlier hops, then the sketches.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    if not (routing_row := next(rows, None)):
        return
    (ids, _, *edges), counts = unpack(routing_row["packed"]), unpack(
        next(rows)["packed"]
    )
    accumulator = _SketchAccumulator(ids, hubs)
    for row in rows:
        receivers, senders, *compressed_sketches = unpack(row["packed"])
        accumulator.add(receivers, senders, _Sketches.restored(*compressed_sketches))
    counts.append(accumulator.counts())
    if last:
        yield {"id": ids, "counts": np.column_stack(counts).tolist()}
    else:
        yield _build_message(routing_row["block"], _COUNTS, counts)
        yield from _send_sketches(accumulator.sketches(), *edges)
