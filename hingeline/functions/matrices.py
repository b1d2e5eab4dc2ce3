"""Matrix helpers and conversions between Arrow batches and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_feature_matrices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch's non-feature columns and its `features` as a matrix of row vectors.

    Rows without exactly `width` finite values are dropped. This check is much cheaper on a
    matrix than in a Spark filter.
    """
    for batch in batches:
        lengths = batch["features"].value_lengths().fill_null(0).to_numpy()
        indices = np.flatnonzero(lengths == width)
        vectors = (
            batch["features"]
            if len(indices) == len(batch)
            else batch["features"].take(indices)
        )
        matrix = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(indices), width)
        )
        finite_mask = np.isfinite(matrix).all(axis=1)
        if finite_mask.any():
            metadata = batch.drop_columns("features").take(indices[finite_mask])
            yield metadata, matrix if finite_mask.all() else matrix[finite_mask]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a float64 matrix, one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64, copy=False)
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def dot_products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `vectors @ weights.T` in float64, with bit-identical results for equal vectors.

    Blocked matrix multiplication rounds a row differently depending on its position in the
    batch, so duplicate samples would no longer tie.
    """
    return np.vecdot(vectors.astype(np.float64, copy=False)[:, None, :], weights)


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric positive-definite matrix by eigendecomposition.

    `np.linalg.inv` can deadlock in OpenBLAS after a fork, and PySpark forks its process.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors / eigenvalues @ eigenvectors.T


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches to at least `min_rows` rows each. The last may be smaller."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffered)


def group_row_indices(
    column: pa.Array, max_rows: int
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct value, including null, with its row indices in chunks of `max_rows`."""
    encoded = column.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for value, indices in zip(encoded.dictionary.to_pylist(), groups):
        for start in range(0, len(indices), max_rows):
            yield value, indices[start : start + max_rows]
