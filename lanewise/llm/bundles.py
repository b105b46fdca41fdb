"""Serialise non-negative integer arrays as compressed blobs, so Spark shuffles one row instead of thousands."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lanewise.llm.texts import counts_to_offsets


def pack(*arrays: np.ndarray) -> bytes:
    """Split equal-length arrays into byte planes and compress them into one blob.

    Byte planes compress well because adjacent values usually share their high bytes. The header
    stores the array length and the byte width used by each array.
    """
    widths = [-(-int(values.max(initial=0)).bit_length() // 8) for values in arrays]
    planes = np.empty((sum(widths), len(arrays[0])), np.uint8)
    for plane, view in zip(planes, _split_byte_planes(arrays, widths)):
        plane[:] = view
    return (
        len(arrays[0]).to_bytes(4)
        + bytes(widths)
        + pa.compress(planes.ravel(), "zstd", asbytes=True)
    )


def unpack(
    column: pa.ChunkedArray, dtypes: Sequence[type]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decompress a column of blobs, returning the concatenated arrays and each blob's offsets into them."""
    blobs = column.to_pylist()
    offsets = counts_to_offsets([int.from_bytes(blob[:4]) for blob in blobs])
    arrays = [np.zeros(offsets[-1], dtype) for dtype in dtypes]
    for blob, start, end in zip(blobs, offsets, offsets[1:]):
        widths = blob[4 : 4 + len(dtypes)]
        payload = blob[4 + len(dtypes) :]
        planes = np.frombuffer(
            pa.decompress(payload, sum(widths) * (end - start), "zstd"), np.uint8
        )
        views = _split_byte_planes([values[start:end] for values in arrays], widths)
        for view, plane in zip(views, planes.reshape(sum(widths), end - start)):
            view[:] = plane
    return arrays, offsets


def _split_byte_planes(
    arrays: Sequence[np.ndarray], widths: Sequence[int]
) -> list[np.ndarray]:
    return [
        array.view(np.uint8)[i :: array.itemsize]
        for array, width in zip(arrays, widths)
        for i in range(width)
    ]
