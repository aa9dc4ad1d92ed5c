"""Limit a Python worker's memory footprint to what the current batch needs."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by earlier batches to the operating system. Call this before processing a batch.

    Spark reuses Python workers across the stages of a job, and the Arrow and NumPy allocators each retain freed memory.
    A worker's footprint would otherwise grow to the sum of their peaks, even if those occur in different operators.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
