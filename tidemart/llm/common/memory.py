"""Release unused memory so that an idle Python process doesn't compete with the JVM for it."""

import ctypes
import gc
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS; the Arrow and C allocators would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
