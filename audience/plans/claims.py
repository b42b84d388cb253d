"""Claims on segments, so that no two runs refresh one at the same time.

A claim is a file that a run creates in a folder of its segment. Storage creates
a file only once, so of several runs that try at the same time one succeeds. A
claim ends when its run releases it, or some hours later if that run crashed;
the next run then takes the next number.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from audience.plans import store

Key = tuple[int, int]
DONE = ".done"


def _names(spark: SparkSession, folder: str) -> dict[str, int]:
    """The files in a folder with the time of each one's creation in seconds."""
    fs, path = store.hadoop_path(spark, folder)
    if not fs.exists(path):
        return {}
    return {s.getPath().getName(): s.getModificationTime() / 1000 for s in fs.listStatus(path) if s.isFile()}


def _take(spark: SparkSession, folder: str, owner: str, hours: float, now: float) -> bool:
    names = _names(spark, folder)
    numbers = [int(n) for n in names if n.isdigit()]
    last = max(numbers, default=0)
    if last and f"{last}{DONE}" not in names and now < names[str(last)] + hours * 3600:
        return store.read_text(spark, store.join_path(folder, str(last))) == owner
    return store.create_new(spark, store.join_path(folder, str(last + 1)), owner)


def take(spark: SparkSession, root: str, keys: Iterable[Key], owner: str, hours: float = 24, now: float | None = None) -> set[Key]:
    """Those of the segments that ``owner`` holds from now on; the others are held by other runs."""
    keys, now = list(keys), time.time() if now is None else now
    with ThreadPoolExecutor(16) as pool:
        held = pool.map(lambda k: _take(spark, store.join_path(root, f"{k[0]}-{k[1]}"), owner, hours, now), keys)
        return {k for k, mine in zip(keys, held, strict=True) if mine}


def release(spark: SparkSession, root: str, keys: Iterable[Key]) -> None:
    """End the newest claim on each segment; its run must hold it."""
    def end(key: Key) -> None:
        folder = store.join_path(root, f"{key[0]}-{key[1]}")
        last = max((int(n) for n in _names(spark, folder) if n.isdigit()), default=0)
        store.create_new(spark, store.join_path(folder, f"{last}{DONE}"), "")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(end, keys))
