"""Submitting independent Spark jobs concurrently.

Writes that do not depend on each other (the four dimensions, the three
facts, the six tables of a quality run) are submitted from a small thread
pool, so the cluster's scheduler can overlap them instead of idling between
short jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6


def run_all(tasks: dict[str, Callable[[], T]], workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run the callables concurrently; results by name; the first failure is raised."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
