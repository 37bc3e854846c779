"""Whole Arrow text columns as flat byte buffers, and work on them with numpy.

A batch of texts is one contiguous UTF-8 buffer with an offset per text. The
helpers here cut that buffer into pieces (words, chunks between spaces) without
creating a Python object per piece, so per-byte work runs at memory speed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``n + 1`` offsets into them.

    A null text is empty. The bytes are a view on the column where possible.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The consecutive pieces of ``data`` between ``offsets`` as a binary column."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def spans(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n-1`` for every length ``n``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets ``0, l0, l0 + l1, ...`` with the total as the last one."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def sliced(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Split a batch into runs of rows whose texts hold about ``max_bytes``.

    Bounds the memory of per-byte work; a single longer text is its own run.
    Memory of earlier batches goes back to the system, since Python workers live
    on from stage to stage.
    """
    pa.default_memory_pool().release_unused()
    index = batch.schema.get_field_index(column)
    _, offsets = text_buffer(batch.column(index))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last
