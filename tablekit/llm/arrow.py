"""Small helpers for functions that work on Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as strings, with null as empty text."""
    return pc.fill_null(batch.column(name).cast(pa.string()), "")


def slices(batch: pa.RecordBatch, name: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each slice holds about ``max_bytes`` of text.

    A row longer than that makes a slice of its own, so memory follows the longest text.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        if end > first:
            yield batch.slice(first, end - first)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
