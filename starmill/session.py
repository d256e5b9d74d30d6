"""SparkSession configuration and concurrent execution of independent Spark jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and shuffle sizes come from `spark-submit` unless given."""
    builder = SparkSession.builder.appName("starmill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.maxConcurrentOutputFileWriters": "8",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set explicitly.

    Threads share a session, so each key is reference-counted and unset only when the last
    context using it exits.
    """
    with _lock:
        managed_keys = [
            k
            for k in defaults
            if _conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job(item)` for each item in a thread pool, so jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
