"""NumPy views of Arrow byte strings, and array compression for shuffling many small records as one payload."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    combined = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    if not len(combined):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    combined = combined.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = combined.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(combined) + 1, 8 * combined.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap contiguous bytes in a zero-copy Arrow binary array with elements of the given sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return (key, row indices) pairs in ascending key order, preserving row order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, group_starts[1:]))


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays into one payload. Each byte plane is encoded separately because the high bytes barely vary."""
    compressor = zstandard.ZstdCompressor().compressobj(
        sum(array.nbytes + 8 for array in arrays)
    )
    chunks = [
        compressor.compress(
            np.array([len(array) for array in arrays], np.int64).tobytes()
        )
    ]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def decompress_arrays(payload: bytes, *dtypes: DTypeLike) -> list[np.ndarray]:
    """Decompress a payload from `compress_arrays`, given the dtypes of the original arrays."""
    data = zstandard.decompress(payload)
    arrays, offset = [], 8 * len(dtypes)
    for count, dtype in zip(
        np.frombuffer(data, np.int64, len(dtypes)).tolist(), map(np.dtype, dtypes)
    ):
        planes = np.frombuffer(data, np.uint8, count * dtype.itemsize, offset).reshape(
            dtype.itemsize, count
        )
        arrays.append(planes.T.flatten().view(dtype))
        offset += planes.size
    return arrays
