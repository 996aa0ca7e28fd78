"""Task-side helpers for ragged arrays, represented as a flat NumPy array of values plus row ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row; empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice consecutive rows into batches; a batch may exceed ``target_size`` by less than the size of its last row."""
    batch_offsets = find_run_offsets(
        lengths_to_offsets(sizes)[:-1] // target_size
    ).tolist()
    return map(slice, batch_offsets, batch_offsets[1:])


def flatten(list_array: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list column."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    ), lengths_to_offsets(lengths)


def list_array_to_matrix(list_array: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix."""
    return flatten(list_array)[0].reshape(len(list_array), -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`list_array_to_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_binary(
    column: ArrowColumn, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as ``dtype`` values plus row offsets; nulls are treated as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), lengths_to_offsets([])
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row as binary to avoid per-element processing in Spark; the inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
