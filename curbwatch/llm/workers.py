"""Memory of Python workers, which Spark keeps and reuses from one operator to the next."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa

from curbwatch.llm.tokens import encoder

# The C library's number for the size from which blocks are mapped on their own.
M_MMAP_THRESHOLD = -3


def release_memory() -> None:
    """Give free memory back to the machine; an idle worker would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU's C library has it
    if trim:
        trim(0)


def return_large_blocks() -> None:
    """Have arrays of a megabyte and more go back to the machine as soon as they are freed."""
    pa.set_memory_pool(pa.system_memory_pool())
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)  # GNU's C library has it
    if mallopt:
        mallopt(M_MMAP_THRESHOLD, 1 << 20)


def forget_vocabularies() -> None:
    """Drop tokenizers that an earlier operator left in this worker, and keep no free memory from here on."""
    return_large_blocks()
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()
    release_memory()
