"""Dot products of sparse rows, for bounded blocks of a table within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Columns that are non-zero in more than this fraction of rows use dense matrix multiplication.
DENSITY_THRESHOLD = 0.05

PRODUCTS_PER_BATCH = 2**17


class Cells(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format. Duplicate entries are summed."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def between(self, start: int, end: int) -> "Cells":
        """Return the rows in the range [`start`, `end`). The cells must be sorted by row."""
        cell_slice = slice(*np.searchsorted(self.rows, [start, end]))
        return Cells(
            min(end, self.height) - start,
            self.rows[cell_slice] - start,
            self.columns[cell_slice],
            self.values[cell_slice],
        )


def get_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of every element in a list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def dot_products(left: Cells, right: Cells) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield, for each batch of `left` rows, its row slice and its dot products with all rows of `right`.

    The cells of `left` must be sorted by row, and `right` must have at least one cell.
    """
    order = np.argsort(right.columns)
    right_rows = right.rows[order]
    right_values = right.values[order]
    col_offsets = np.flatnonzero(np.diff(right.columns[order], prepend=-1))
    columns = right.columns[order[col_offsets]]
    col_counts = np.diff(col_offsets, append=len(order))
    is_dense = col_counts > DENSITY_THRESHOLD * right.height
    dense_cols = np.cumsum(is_dense) - 1
    right_dense_mask = np.repeat(is_dense, col_counts)
    dense_right = np.zeros((is_dense.sum(), right.height))
    flat_indices = np.repeat(dense_cols, col_counts) * right.height + right_rows
    np.add.at(
        dense_right.ravel(),
        flat_indices[right_dense_mask],
        right_values[right_dense_mask],
    )

    left_col_indices = (
        pc.index_in(left.columns, pa.array(columns)).fill_null(-1).to_numpy()
    )
    batch_size = max(PRODUCTS_PER_BATCH // max(dense_right.shape), 1)
    for start in range(0, left.height, batch_size):
        end = min(start + batch_size, left.height)
        cell_slice = slice(*np.searchsorted(left.rows, [start, end]))
        rows = left.rows[cell_slice] - start
        cols = left_col_indices[cell_slice]
        values = left.values[cell_slice]
        dense_mask = (cols >= 0) & is_dense[cols]
        sparse_mask = (cols >= 0) & ~is_dense[cols]

        dense_left = np.zeros((end - start, len(dense_right)))
        np.add.at(
            dense_left.ravel(),
            rows[dense_mask] * len(dense_right) + dense_cols[cols[dense_mask]],
            values[dense_mask],
        )
        products = dense_left @ dense_right

        match_counts = col_counts[cols[sparse_mask]]
        right_indices = np.repeat(
            col_offsets[cols[sparse_mask]] + match_counts - np.cumsum(match_counts),
            match_counts,
        ) + np.arange(match_counts.sum())
        output_indices = (
            np.repeat(rows[sparse_mask] * right.height, match_counts)
            + right_rows[right_indices]
        )
        np.add.at(
            products.ravel(),
            output_indices,
            np.repeat(values[sparse_mask], match_counts) * right_values[right_indices],
        )
        yield slice(start, end), products
