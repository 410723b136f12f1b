"""Helpers for creating a Spark session and sharing it between jobs."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from claimdesk.domain import NETWORK_TIMEZONE

log = logging.getLogger(__name__)

T = TypeVar("T")

# A table partitioned by station has a few large files and thousands of tiny ones. By default Spark assumes a
# 4 MB open cost per file, sizes its tasks accordingly, and then packs all the large files into the first task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

# Results don't depend on these settings, so the jobs also run in an externally created session.
DEFAULT_SETTINGS = {
    # Keep ad hoc queries in the same session consistent with the jobs: local time zone, and codes read as strings.
    "spark.sql.session.timeZone": NETWORK_TIMEZONE,
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Split skewed keys even at the cost of an extra shuffle, and keep skew detectable above 2000 partitions,
    # where Spark would otherwise record only the average size of shuffle blocks.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    **SMALL_FILE_SETTINGS,
    # Plans build faster when Python doesn't record a call site for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROWS_PER_TASK = 1_000_000
_MAX_TASKS = 50_000

# Maps (session id, setting name) to the original value and the active overrides, newest first.
_overrides: dict[tuple[int, str], tuple[str | None, list[str]]] = {}
_overrides_lock = threading.Lock()


def create_session(
    app_name: str = "claimdesk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are left to ``spark-submit`` or ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        log.warning(
            "Partition values with accents need a UTF-8 locale on local disks. Set LANG=C.UTF-8."
        )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Contexts in different threads, such as those of two running streams, may overlap and exit in any order.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = _ROWS_PER_TASK
) -> int:
    """Return the task count for ``n_rows`` rows: capped to keep shuffles manageable, but at least one per core."""
    return max(
        min(n_rows // rows_per_task, _MAX_TASKS), spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently, so that a small step doesn't leave the cluster idle.

    Returns the results keyed by step name. An exception is raised only after all steps have finished.
    """
    return {
        name: future.result()
        for name, future in try_run_concurrently(spark, steps).items()
    }


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Like ``run_concurrently``, but return completed futures so the caller can inspect each result or exception."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = (id(spark), name)
    with _overrides_lock:
        original, active_values = _overrides.get(key) or (
            spark.conf.get(name, None),
            [],
        )
        spark.conf.set(name, value)
        active_values.insert(0, value)
        _overrides[key] = (original, active_values)
    try:
        yield
    finally:
        with _overrides_lock:
            active_values.remove(value)
            restored = active_values[0] if active_values else _overrides.pop(key)[0]
            if restored is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored)
