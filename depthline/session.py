"""Spark session configuration, shared scratch storage and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default encoding, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Job results do not depend on the tuning."""
    builder = SparkSession.builder.appName("depthline").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depthline-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared scratch directory."""
    path = f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _log.info("Using the new folder %s", path)
    return path


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    scratch_dir = get_shared_scratch_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
