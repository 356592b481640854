"""Return memory from Python workers to the system.

Spark keeps its Python workers from one stage to the next. What they freed stays with their allocators, so
each worker would go on holding the most that any earlier stage has used.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Hand freed memory back, as far as the platform's allocator can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy_batches(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, releasing memory once a partition is done."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def tidy_groups(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work`` for ``applyInArrow``, releasing memory after each group."""

    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        release_memory()
        return out

    return run
