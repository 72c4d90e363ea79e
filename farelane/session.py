"""SparkSession helpers with defaults tuned for these jobs. The library also works with any other session."""

import io
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from farelane.sources import files
from farelane.sources.scratch import get_scratch_root

DEFAULT_SPARK_CONF = {
    # Unattended jobs don't need the Spark UI; the event log provides the same information afterwards.
    "spark.ui.enabled": "false",
    # Capturing a call site for every column is more expensive than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans. These two settings let them reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master, memory and paths come from ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("farelane").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so tasks can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}-{sc.applicationId}.zip"
    if not package_dir.is_dir() or any(
        path.endswith(zip_name) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_scratch_root(spark)}/{zip_name}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in argument order. All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
