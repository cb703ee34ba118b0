"""Spark session setup, the shared checkpoint directory and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
HUGE_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark caches only 100 generated classes by default, and a regenerated class is interpreted until JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_wide_row_codegen(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM can JIT-compile, unless the caller has already set a limit.

    A projection of 60 or more columns generates a single method of over 8,000 bytes, which the JVM never JIT-compiles.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT, "8000")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", "").rstrip("/")
    checkpoint_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            checkpoint_dir is None
            or f"{urlparse(configured_dir).path}/" not in checkpoint_dir
        ):
            context.setCheckpointDir(configured_dir)
        return configured_dir
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for this job run under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
