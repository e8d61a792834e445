"""Spark session setup, shared checkpoint storage and concurrent job submission."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works in any other session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams rerun the same plans every few seconds, so reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session tuned for these jobs, with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("coldaisle").config(
        map=_DEFAULT_SETTINGS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local mode falls back to a temporary directory. On a cluster, that directory would
    be inaccessible to other nodes and would be lost if its host failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldaisle-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for the tables of a one-off run."""
    return f"{shared_folder(spark).rstrip('/')}/coldaisle-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so a plan can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    current_dir = urlparse(sc.getCheckpointDir() or "").path
    if not PurePosixPath(current_dir).is_relative_to(urlparse(checkpoint_dir).path):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently so none waits on another's straggler tasks.

    Results are returned in submission order. Exceptions are raised only after all jobs finish.
    """
    inherit_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_settings(job)) for job in jobs]
    return [future.result() for future in futures]
