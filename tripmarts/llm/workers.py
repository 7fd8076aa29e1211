"""Memory of the Python workers, which Spark reuses for the tasks of all steps.

A process keeps freed memory for itself, so each worker would stay as large as
its largest task made it, while the executor's own memory grows beside it.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

from tripmarts.llm.hashing import text_chunks

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Bytes of text handed to a task's code at once; what it makes of them takes several times more.
PART_BYTES = 1 << 22
#: What tasks of one kind keep for each other, by the content it was made from.
_SHARED: dict[str, object] = {}


def shared(content: str, make: Callable[[str], object]) -> object:
    """``make(content)``, kept while the worker's tasks ask for the same or until ``lean`` runs another kind of task."""
    if content not in _SHARED:
        _SHARED.clear()
        _SHARED[content] = make(content)
    return _SHARED[content]


def drop_shared() -> None:
    _SHARED.clear()


def release() -> None:
    """Return freed memory to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(task: Task, sharing: bool = False) -> Task:
    """``task`` for ``mapInArrow``, after which the worker is as small as before.

    Only with ``sharing`` does it find what earlier tasks kept by ``shared``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sharing:
            drop_shared()
        yield from task(batches)
        release()

    return run


def small_batches(batches: Iterator[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has at most ``most`` bytes, or a single text."""
    for batch in batches:
        for low, high in text_chunks(batch["text"], most):
            yield batch.slice(low, high - low)
