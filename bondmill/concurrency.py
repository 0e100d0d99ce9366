"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, keys: Collection[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action`` for all keys concurrently, so straggler tasks do not leave cores idle.

    The threads inherit the caller's job group and scratch scope. Exceptions propagate only after
    all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(keys))) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently_on_frames(
    dfs: Mapping[Key, DataFrame], action: Callable[[Key, DataFrame], Result]
) -> dict[Key, Result]:
    """Like :func:`run_concurrently`, but pass each key and its DataFrame to ``action``."""
    if not dfs:
        return {}
    return run_concurrently(
        next(iter(dfs.values())).sparkSession, dfs, lambda key: action(key, dfs[key])
    )
