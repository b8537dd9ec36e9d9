"""What a Python worker keeps in memory from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_HELD: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object for ``key``, made once for the tasks that follow each other
    in this process. Spark reuses a worker for other stages; the first task that
    asks for another object frees the one held before."""
    if key not in _HELD:
        _HELD.clear()
        pa.default_memory_pool().release_unused()
        _HELD[key] = make()
    return _HELD[key]
