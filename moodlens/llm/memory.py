"""What Python workers keep between batches, and what they give back.

Spark reuses Python workers for many stages. Models and tables that tasks build once must not stay
when another operator's tasks follow, or an executor holds those of all stages at once.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import TaskContext

_kept: dict[Any, Any] = {}
_stage: list[int | None] = [None]


def kept_for_stage(key: Any, build: Callable[[], Any]) -> Any:
    """The value of ``build()``, built once per worker and stage."""
    enter_stage()
    if key not in _kept:
        _kept[key] = build()
    return _kept[key]


def enter_stage() -> None:
    """Drops what was kept for another stage and returns freed memory to the system."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage == _stage[0]:
        return
    _stage[0] = stage
    _kept.clear()
    gc.collect()
    return_freed()


def return_freed() -> None:
    """Returns freed memory to the system, which a worker without further tasks would hold."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call; elsewhere freed memory stays with the worker.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
