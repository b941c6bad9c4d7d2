"""Spark sessions, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridmart.files import FileSystem

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when runtime stats show the build side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A warehouse load has several hundred distinct stages; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_RUN_SUBFOLDER = f"gridmart-{uuid.uuid4().hex}"
_folder_lock = threading.Lock()

_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_override_lock = threading.Lock()


def build_session(
    app_name: str = "gridmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's runtime configuration.

    Contexts in different threads may overlap; the last to exit restores the original values.
    """
    token = object()
    with _override_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), {None: spark.conf.get(name)})[
                token
            ] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            for name in settings:
                values = _overrides[spark, name]
                del values[token]
                spark.conf.set(name, [*values.values()][-1])
                if len(values) == 1:
                    del _overrides[spark, name]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which must be accessible to all executors.

    A checkpoint directory is required, except in local mode, which defaults to a temporary folder.
    """
    with _folder_lock:
        sc = spark.sparkContext
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridmart-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_SUBFOLDER}/{prefix}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder. Call it last, as DataFrames may still read from it."""
    FileSystem(spark, get_shared_folder(spark)).remove_folder(_RUN_SUBFOLDER)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    The result survives executor loss. Unlike an RDD checkpoint, it is columnar and has size
    statistics, which Spark uses to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def concurrently(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> Iterator[list[Future[Outcome]]]:
    """Run ``job`` on the items in a thread pool, so small tables don't leave the cluster idle.

    Yields the futures in input order and waits for all jobs to finish on exit.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run ``job`` on all items concurrently and return the results, or raise the first error."""
    with concurrently(spark, job, items) as futures:
        return [future.result() for future in futures]
