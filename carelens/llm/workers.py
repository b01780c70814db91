"""What the Python workers of the executors keep between tasks.

Workers are used again by later stages. One value at a time stays, so that a
stage does not take memory from those after it.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def worker_value(key: Hashable, make: Callable[[], Any]) -> Any:
    """The value that ``make`` gave for ``key`` in this process; values of other keys are dropped."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Give back the memory that earlier stages left in this process."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
