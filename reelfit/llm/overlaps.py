"""Compute set overlaps as one tile of the product of an incidence matrix with its transpose."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelfit.llm.arrays import (
    factorize,
    flatten,
    numbers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
)

# A dense product is cheaper for columns contributing to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 512
_DENSE_COLUMNS_PER_BATCH = 1024
_PRODUCTS_PER_BATCH = 1 << 20


def find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest (node, other) of the matches between a tile's left and right rows.

    Each row has a `node`, its set `size`, the `columns` it may share, `is_left` and `is_right`,
    and represents `n_copies` documents. `n_links` counts the documents a node matches in this tile.
    """
    is_left, is_right = (np.asarray(tile[side]) for side in ("is_left", "is_right"))
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    nodes, sizes, n_copies = (
        numbers(tile[name]) for name in ("node", "size", "n_copies")
    )
    overlap = overlap_counts(
        tile["columns"].take(left_rows), tile["columns"].take(right_rows)
    )
    # Jaccard similarity is at least t iff the overlap is at least t / (1 + t) of the summed sizes.
    scaled_min_overlap = (
        sizes[left_rows, None] + sizes[right_rows]
    ) * threshold.numerator
    left_idx, right_idx = np.nonzero(
        overlap * (threshold.numerator + threshold.denominator) >= scaled_min_overlap
    )
    src = left_rows[left_idx]
    dst = right_rows[right_idx]
    is_canonical = (src < dst) | ~(is_right[src] & is_left[dst])
    src, dst = src[is_canonical], dst[is_canonical]
    endpoints = np.append(src, dst)
    neighbours = np.append(dst, src)
    n_links = np.bincount(endpoints, n_copies[neighbours], len(tile)).astype(np.int64)
    roots = nodes[_find_component_roots(len(tile), src, dst)]
    return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each left/right pair of lists, which must be deduplicated."""
    (left_values, left_lengths), (right_values, right_lengths) = flatten(left), flatten(
        right
    )
    codes, uniques = factorize(np.concatenate([left_values, right_values]))
    csc_matrices = [
        _to_csc(segment_ids(left_lengths), codes[: len(left_values)], len(uniques)),
        _to_csc(segment_ids(right_lengths), codes[len(left_values) :], len(uniques)),
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    n_products = np.diff(csc_matrices[0][1]) * np.diff(csc_matrices[1][1])
    is_dense = n_products > max(1, _DENSITY_THRESHOLD * overlap.size)

    sparse_columns = np.flatnonzero(~is_dense & (n_products > 0))
    batch_ids = np.cumsum(n_products[sparse_columns]) // _PRODUCTS_PER_BATCH
    for columns in np.split(sparse_columns, np.flatnonzero(np.diff(batch_ids)) + 1):
        left_rows, column_idx = _gather_column_entries(*csc_matrices[0], columns)
        right_rows, entry_idx = _gather_column_entries(
            *csc_matrices[1], columns[column_idx]
        )
        cell_counts = np.bincount(
            left_rows[entry_idx] * len(right) + right_rows, minlength=overlap.size
        )
        overlap += cell_counts.reshape(overlap.shape)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS_PER_BATCH):
        columns = dense_columns[start : start + _DENSE_COLUMNS_PER_BATCH]
        dense_blocks = [
            np.zeros((n_rows, len(columns)), np.float32) for n_rows in overlap.shape
        ]
        for block, csc in zip(dense_blocks, csc_matrices, strict=True):
            block[_gather_column_entries(*csc, columns)] = 1
        overlap += (dense_blocks[0] @ dense_blocks[1].T).astype(np.int64)
    return overlap


def _to_csc(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert coordinates to compressed sparse column format: (row indices, column offsets)."""
    return rows[stable_argsort(columns)], lengths_to_offsets(
        np.bincount(columns, minlength=n_columns)
    )


def _gather_column_entries(
    rows: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into `columns` of every entry in those columns."""
    lengths = offsets[columns + 1] - offsets[columns]
    return rows[concat_ranges(offsets[columns], lengths)], segment_ids(lengths)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
