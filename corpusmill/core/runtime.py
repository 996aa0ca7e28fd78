"""Spark runtime helpers: session management, scoped caching and concurrent action submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def get_session(app_name: str) -> SparkSession:
    """Get or create a session; master, memory and partition settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, leaving other sessions unaffected."""
    session = spark.newSession()
    # A builder can set configs on a running session, such as the checkpoint directory, that ``conf.set`` rejects.
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session._jconf.setConfString(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


@contextmanager
def restoring(spark: SparkSession, setting: str) -> Iterator[None]:
    """Restore a session setting to its original value when the block exits."""
    previous = spark.conf.get(setting)
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block; an already cached DataFrame is left as is.

    Lineage is preserved, so partitions lost to an executor failure are recomputed.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization; ``at_once`` caps the concurrency."""
    with ThreadPoolExecutor(at_once or len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
