"""Submit several independent distributed fits at once.

Each fit is itself a set of Spark jobs over the whole table; running a few
concurrently keeps executors busy while one fit waits on the driver
(iterations, tree growth).  Results come back in submission order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Sequence[Callable[[], T]], parallelism: int = 4) -> list[T]:
    """Run zero-argument callables with at most ``parallelism`` at a time."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))
