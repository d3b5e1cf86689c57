"""Submitting independent Spark jobs side by side from driver threads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

A = TypeVar("A")
B = TypeVar("B")


def map_concurrently(fn: Callable[[A], B], items: Iterable[A], parallel: int = 4) -> list[B]:
    """``[fn(x) for x in items]`` with up to ``parallel`` calls running at once.

    Each call may run Spark actions; Spark schedules the jobs of different
    threads side by side. Results keep the order of ``items``; the first
    error is raised after the running calls finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(fn, list(items)))
