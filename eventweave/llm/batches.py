"""Arrow batches in portions of bounded size, for functions that run over texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PORTION_BYTES = 4 << 20


def portions(batch: pa.RecordBatch, column: str, most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose values in ``column`` add up to ``most`` bytes, or single rows above it."""
    values = batch[column]
    if not len(values):
        return
    kind = np.int64 if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type) else np.int32
    ends = np.frombuffer(values.buffers()[1], kind)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    at = 0
    while at < len(values):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
