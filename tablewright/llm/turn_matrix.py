"""Build the prefix trie for one shard of conversations from sorted, padded matrices of turn ids.

Each conversation has one cell for the root and one per turn. After a matrix's rows are sorted, a node is
a run of cells in one column, and a new node starts wherever that column or an earlier one changes.
Concatenating the columns lets a single ``reduceat`` aggregate the nodes at every depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import (
    as_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

TURN_ID_BYTES = 16
PADDING, ROOT = 0, 1
# Cap the matrix width because ``lexsort`` allocates an iterator per column.
MAX_MATRIX_COLUMNS = 1024

# ``node_key`` identifies a node that may span shards; its metrics are partial aggregates for this shard only.
SHARD_NODES_SCHEMA = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, n_words long, ends array<long>, node_key binary, parent_key binary"""


def _sorted_cells(
    conv_ids: np.ndarray, offsets: np.ndarray, turn_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell indices sorted by depth, node and conversation, and a mask of each node's first cell.

    Matrix width is capped at the median remaining row length, so padding never outnumbers the turns.
    Longer conversations continue in another matrix, whose first column is their current node id.
    """
    padded_ids = np.append(turn_ids, PADDING)
    cell_chunks = []
    node_starts = []
    rows = np.arange(len(conv_ids))
    node_ids = np.zeros(len(conv_ids), np.int64)
    depth = 0
    while len(rows):
        remaining = offsets[rows + 1] - offsets[rows] - depth
        columns = np.arange(min(int(np.median(remaining)), MAX_MATRIX_COLUMNS))
        cells = np.where(
            columns < remaining[:, None], offsets[rows, None] + depth + columns, -1
        )
        matrix = np.column_stack([node_ids, padded_ids[cells]])
        order = np.lexsort([conv_ids[rows], *matrix.T[::-1]])
        matrix, cells = matrix[order], cells[order]

        changes = np.ones(matrix.shape, bool)
        changes[1:] = matrix[1:] != matrix[:-1]
        starts = np.logical_or.accumulate(changes, axis=1)[:, 1:]
        cell_chunks.append(cells.T[cells.T >= 0])
        node_starts.append(starts.T[cells.T >= 0])

        has_more = remaining[order] > len(columns)
        rows = rows[order][has_more]
        node_ids = np.cumsum(starts[:, -1])[has_more]
        depth = depth + len(columns)
    return np.concatenate(cell_chunks), np.concatenate(node_starts)


def _prefix_keys(path: bytes) -> list[bytes]:
    """Return a key for each node on ``path``, root first. Keys are stable across shards."""
    turns = (
        path[start : start + TURN_ID_BYTES]
        for start in range(0, len(path), TURN_ID_BYTES)
    )
    return list(
        accumulate(
            turns,
            lambda key, turn: sha256(key + turn).digest()[:TURN_ID_BYTES],
            initial=b"root",
        )
    )


def _build_node_table(
    conv_ids: np.ndarray, paths: list[bytes], word_counts: np.ndarray
) -> pa.Table:
    turn_offsets = lengths_to_offsets([len(path) // TURN_ID_BYTES for path in paths])
    _, ranks = np.unique(
        np.frombuffer(b"".join(paths), f"S{TURN_ID_BYTES}"), return_inverse=True
    )
    turn_ids = np.insert(ranks + 1, turn_offsets[:-1], ROOT)
    n_words = np.insert(word_counts, turn_offsets[:-1], 0)
    offsets = turn_offsets + np.arange(len(turn_offsets))
    row_ids = offsets_to_segment_ids(offsets)
    is_last = np.diff(row_ids, append=len(paths)) > 0

    cells, is_start = _sorted_cells(conv_ids, offsets, turn_ids)
    node_offsets = np.flatnonzero(is_start)
    first_cells = cells[is_start]
    node_ids = np.empty(len(cells), np.int64)
    is_first_cell = np.empty(len(cells), bool)
    node_ids[cells], is_first_cell[cells] = np.cumsum(is_start) - 1, is_start

    def sum_by_node(cell_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cell_values[cells], node_offsets, dtype=np.int64)

    min_conv_ids = np.minimum.reduceat(conv_ids[row_ids[cells]], node_offsets)
    n_children = sum_by_node(np.roll(is_first_cell, -1) & ~is_last)
    # Count each leaf via its first conversation, which also belongs to all of the leaf's ancestors.
    leaf_counts = np.bincount(
        row_ids[first_cells[n_children == 0]], minlength=len(paths)
    )
    cumulative_saved = lengths_to_offsets(n_words * ~is_first_cell)

    keys = np.full(len(node_offsets), None)
    for row in (paths.index(min(paths)), paths.index(max(paths))):
        keys[node_ids[offsets[row] : offsets[row + 1]]] = np.array(
            _prefix_keys(paths[row]), object
        )
    depths = first_cells - offsets[row_ids[first_cells]]
    parents = node_ids[first_cells - 1]
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=depths == 0),
            "n_convs": np.diff(node_offsets, append=len(cells)),
            "n_children": n_children,
            "n_leaves": sum_by_node(leaf_counts[row_ids]),
            "saved_tokens": sum_by_node(
                cumulative_saved[offsets[row_ids + 1]] - cumulative_saved[:-1]
            ),
            "n_words": n_words[first_cells].astype(np.int64),
            "ends": list_array(
                lengths_to_offsets(sum_by_node(is_last)),
                conv_ids[row_ids[cells[is_last[cells]]]],
            ),
            "node_key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(keys[parents], pa.binary(), mask=depths == 0),
        }
    )


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the trie nodes for one range partition of conversations as ``SHARD_NODES_SCHEMA`` batches.

    Each input row has a ``conv_id``, a ``path`` of turn ids and per-turn word counts in ``words``.
    Only nodes on the shard's first and last paths can span shards, so only those get a key.
    """
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        conv_ids, paths, words = pa.concat_batches(non_empty_batches).columns
        yield from _build_node_table(
            conv_ids.to_numpy(), as_bytes(paths), words.flatten().to_numpy()
        ).to_batches(2**16)
