"""Memory cleanup for Python workers, which are reused across tasks and count toward their executor's memory limit."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_unused() -> None:
    """Return freed memory to the OS. Arrow and numpy retain it in separate allocators and cannot share it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_cleanup(function: BatchFunction) -> BatchFunction:
    """Wrap `function` to release unused memory before and after each task."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        yield from function(batches)
        release_unused()

    return wrapper
