"""Many numbers of a row as one binary column: 64-bit floats side by side.

Tasks take such a column as one matrix, where a column for each number would be converted value
by value. Null is stored as a NaN of its own, so that it stays apart from a NaN in the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_NULL = np.uint64(0x7FF8000000000FAB)


def pack(values: np.ndarray, known: np.ndarray) -> pa.Array:
    """One binary value for each row of ``values``; null where ``known`` is false."""
    bits = np.where(known, np.ascontiguousarray(values, np.float64).view(np.uint64), _NULL)
    ends = np.arange(len(bits) + 1, dtype=np.int32) * np.int32(8 * bits.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer(ends), pa.py_buffer(bits)])


def is_packed(columns: list[pa.Array]) -> bool:
    return len(columns) == 1 and (pa.types.is_binary(columns[0].type) or pa.types.is_large_binary(columns[0].type))


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each row, read-only, and which of them are null."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(np.float64).reshape(len(column), -1)
    return values, values.view(np.uint64) == _NULL
