"""Encode integer sequences as compact binary values, so that many integers can be shuffled in one row.

Integers are stored as varints: seven bits per byte, least significant first, with the high bit as a continuation flag.
"""

import numpy as np
import pyarrow as pa

_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Varint-encode unsigned integers into one binary value per pair of adjacent ``bounds`` (default: one for all)."""
    remaining = values.astype(np.uint64)
    byte_offsets = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_THRESHOLDS, remaining, side="right") + 1)
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    offsets = byte_offsets[[0, -1] if bounds is None else bounds].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def pack_hashes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack integers at a fixed eight bytes each, which is smaller than varints for values that use all 64 bits."""
    offsets = (8 * bounds).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode all varints into one flat array, and return it with the bounds of each binary value's slice."""
    chunked = pa.chunked_array(
        packed if isinstance(packed, pa.ChunkedArray) else [packed]
    ).cast(pa.large_binary())
    _, offsets, data_buffer = pa.concat_arrays(
        [pa.array([], pa.large_binary()), *chunked.chunks]
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    values = np.zeros(len(starts) - 1, np.uint64)
    active = np.arange(len(starts) - 1)
    for byte_index in range(len(_VARINT_THRESHOLDS) + 1):
        current_bytes = data[starts[active] + byte_index]
        values[active] |= (current_bytes & 127).astype(np.uint64) << np.uint64(
            7 * byte_index
        )
        active = active[current_bytes > 127]
    return values, np.searchsorted(starts, offsets)
