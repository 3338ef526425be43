"""Spark session configuration and job execution helpers."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Use RocksDB because streams keep every seen ID in state, which outgrows the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Write valid and rejected rows to separate files concurrently to avoid a per-task sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    **STATE_STORE_SETTINGS,
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
TIME_LIMIT_SECONDS = 360

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("postalmill").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action within the context.

    Otherwise the files remain until garbage collection and pile up across materialized steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """On timeout, cancel the Spark jobs started within the context and raise TimeoutError."""
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may occur between two jobs, so keep cancelling until the context exits.
        while not finished.wait(0.5 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
        if timed_out.is_set():
            raise TimeoutError(f"stopped at the time limit of {seconds} seconds")
