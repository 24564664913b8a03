"""Helpers that limit memory usage in Python workers, which share executor memory with the JVM."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2 << 20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices covering about 2 MB of text each, to bound per-chunk allocations."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // _CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
