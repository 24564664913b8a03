"""Spark session setup, config overrides and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each pipeline runs many short Spark jobs; these three settings reduce per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Active ``configured`` overrides per (session, key), newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("kilocast").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    Contexts may overlap across threads: the original value is restored when the last one exits.
    """
    with _overrides_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).insert(
                0, str(value)
            )
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                values = _overrides[spark, key]
                values.remove(str(value))
                if values[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[0])
                if len(values) == 1:
                    del _overrides[spark, key]


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` for each item on up to ``at_once`` threads to improve core utilization."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs, at_once=len(jobs))
