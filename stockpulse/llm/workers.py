"""Care for the Python processes that run tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(task: ArrowTask) -> ArrowTask:
    """``task``, and at its end the memory it has freed goes back to the system.

    Spark keeps Python workers for later tasks. What one stage needed would otherwise stay
    with them, beside what the next stage and the JVM need.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of Linux has it
        if trim:
            trim(0)

    return run
