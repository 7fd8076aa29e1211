"""Python workers stay small between the tasks of different steps."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tripmarts.llm.workers import lean, shared, small_batches


def _resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_task_gives_back_its_memory():
    pinned = []

    def task(batches):
        for batch in batches:
            used = [np.ones(1000) for _ in range(40_000)]
            # Lies above the rest, which a process therefore keeps after it is freed.
            pinned.append(np.ones(1000))
            assert _resident_mb() > before + 250 and len(used)
            yield batch

    before = _resident_mb()
    batch = pa.record_batch({"text": ["a"]})
    assert list(lean(task)([batch])) == [batch]
    assert _resident_mb() < before + 100


def test_only_tasks_of_one_kind_share():
    made = []

    def task(batches):
        shared("content", lambda content: made.append(content) or content)
        yield from batches

    for sharing in (True, True, False, True):
        list(lean(task, sharing)([]))
    assert len(made) == 2


def test_small_batches_hold_all_rows_in_order():
    texts = ["one", None, "", "a long text " * 20, "two", "three"]
    batch = pa.record_batch({"doc_id": list(range(6)), "text": texts})
    parts = list(small_batches([batch], 10))
    assert len(parts) > 2 and [t for part in parts for t in part["text"].to_pylist()] == texts
