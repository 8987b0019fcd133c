"""Memory of the Python processes that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return what this process no longer uses to the system, where the C library can do so.

    Waiting processes would otherwise keep the memory of their largest task.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
