"""Release memory once a sample or a parsed file is no longer needed."""

import ctypes
import gc
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused memory cached by the Arrow and C allocators to the operating system.

    Neither allocator can reuse the other's cached memory, so a process that fits several models in
    sequence would otherwise retain the sum of their peak usage until it exits.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
