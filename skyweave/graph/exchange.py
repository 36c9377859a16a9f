"""Block-based message passing for iterative algorithms in which every vertex reads its neighbours' values.

Edges are partitioned into blocks once. Each step then shuffles one packed row per pair of blocks, holding one value for
each vertex that the receiving block reads. A join would instead shuffle and sort one row per edge.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from skyweave.graph.blocks import (
    Block,
    block_count,
    block_of,
    distinct,
    map_blocks,
    pack,
    unpack,
)
from skyweave.operators.arrays import Columns, arrow_schema, map_partitions
from skyweave.storage.scratch import snapshot

State = list[np.ndarray]
# Takes a block, the state columns of its source vertices, and rows of shared columns indexed by the block's ``ends``.
BlockStep = Callable[[Block, State, np.ndarray], State]

_MESSAGE_SCHEMA = "block int, sender int, packed binary"
# Sentinel sender id for the message that carries a block's own state to the next step.
_SELF_SENDER = -1


class Exchange:
    """A block-partitioned graph in which each ``src`` vertex reads values from its ``dst`` neighbours.

    Built from ``n_edges`` materialized edges with an optional ``weight``. Every vertex must appear as a ``src``.
    """

    def __init__(self, edges: DataFrame, n_edges: int) -> None:
        self._n_blocks = n_blocks = block_count(edges.sparkSession, n_edges)
        both_directions_expr = (
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, looks)"
        )
        routing_edges = edges.selectExpr(
            both_directions_expr, *edges.drop("src", "dst").columns
        )
        routing_edges = routing_edges.withColumn("peer", block_of("dst", n_blocks))

        def pack_routing_table(
            block_id: int, columns: dict[str, np.ndarray]
        ) -> Columns:
            return {
                "block": [block_id],
                "routed": [pack(_build_routing_table(n_blocks, **columns))],
            }

        self._blocks = snapshot(
            map_blocks(
                routing_edges,
                "src",
                n_blocks,
                "block int, routed binary",
                pack_routing_table,
            )
        )

    def run(
        self,
        state: DataFrame,
        n_shared: int,
        step: BlockStep,
        n_steps: int,
        schema: str,
    ) -> DataFrame:
        """Apply ``step`` ``n_steps`` times and return the final state as ``id`` plus the columns of ``schema``.

        ``state`` has one row per vertex: its ``id``, the ``n_shared`` columns sent to neighbours, then any others.
        """
        n_blocks = self._n_blocks
        column_names = arrow_schema(schema).names
        # A tiny graph fits in a single block, so its steps run locally without exchanging messages.
        n_exchanges = n_steps if n_blocks > 1 else 0

        def pack_initial_state(
            block_id: int, columns: dict[str, np.ndarray]
        ) -> Columns:
            _, order = np.unique(columns.pop("id"), return_index=True)
            return {
                "block": [block_id],
                "sender": [_SELF_SENDER],
                "packed": [pack(values[order] for values in columns.values())],
            }

        def run_superstep(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for (
                block_id,
                (*_, send_indices, send_offsets),
                block_state,
            ) in _apply_block_step(batches, step):
                shared_values = np.column_stack(block_state[:n_shared])
                outbox = {
                    peer: pack([shared_values[send_indices[start:end]]])
                    for peer, (start, end) in enumerate(pairwise(send_offsets))
                    if start < end
                }
                senders = [_SELF_SENDER] + [block_id] * len(outbox)
                yield {
                    "block": [block_id, *outbox],
                    "sender": senders,
                    "packed": [pack(block_state), *outbox.values()],
                }

        def compute_final_state(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, (*block_arrays, send_indices, _), block_state in _apply_block_step(
                batches, step
            ):
                for _ in range(n_steps - n_exchanges):
                    block_state = step(
                        Block(*block_arrays),
                        block_state,
                        np.column_stack(block_state[:n_shared])[send_indices],
                    )
                yield {
                    "id": Block(*block_arrays).sources,
                    **dict(zip(column_names, block_state, strict=True)),
                }

        messages = map_blocks(
            state, "id", n_blocks, _MESSAGE_SCHEMA, pack_initial_state
        )
        for _ in range(n_exchanges):
            messages = map_partitions(
                self._delivered(messages), _MESSAGE_SCHEMA, run_superstep
            )
        return map_partitions(
            self._delivered(messages), f"id bigint, {schema}", compute_final_state
        )

    def discard(self) -> None:
        """Delete the stored blocks. Results that have not been materialized must not be used afterwards."""
        self._blocks.discard()

    def _delivered(self, messages: DataFrame) -> DataFrame:
        """Join each block to its ``inbox`` of messages. All steps in a query plan reuse one shuffle of the blocks."""
        blocks, messages = (
            df.repartitionById(self._n_blocks, "block")
            for df in (self._blocks.rows, messages)
        )
        inboxes = messages.groupBy("block").agg(
            collect_list(struct("sender", "packed")).alias("inbox")
        )
        return blocks.hint("merge").join(inboxes, "block")


def _build_routing_table(
    n_blocks: int, looks: np.ndarray, peer: np.ndarray, **edges: np.ndarray
) -> list[np.ndarray]:
    """Return a block's arrays, followed by the indices of the sources to send and each peer block's offset into them.

    The block's ``ends`` are remapped to index the received values in arrival order. ``looks`` is true for the original
    edges and false for their reverses.
    """
    block = Block.of(**{name: values[looks] for name, values in edges.items()})
    senders = np.empty(len(block.targets), np.int32)
    senders[block.targets.searchsorted(edges["dst"][looks])] = peer[looks]
    arrival_positions = np.empty_like(senders)
    arrival_positions[np.argsort(senders, kind="stable")] = np.arange(len(senders))
    send_keys = distinct(
        peer[~looks].astype(np.int64) << 32
        | block.sources.searchsorted(edges["src"][~looks])
    )
    send_offsets = send_keys.searchsorted(np.arange(n_blocks + 1) << 32)
    return [
        *block._replace(targets=np.empty(0), ends=arrival_positions[block.ends]),
        send_keys.astype(np.int32),
        send_offsets,
    ]


def _apply_block_step(
    batches: Iterator[pa.RecordBatch], step: BlockStep
) -> Iterator[tuple[int, list[np.ndarray], State]]:
    """Yield each block's id, routing table and next state. The state is unchanged until neighbour values arrive."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        routing_table = unpack(row["routed"])
        block_state, *received = (
            unpack(message["packed"])
            for message in sorted(row["inbox"], key=itemgetter("sender"))
        )
        if received:
            block_state = step(
                Block(*routing_table[:-2]),
                block_state,
                np.concatenate([values for (values,) in received]),
            )
        yield row["block"], routing_table, block_state
