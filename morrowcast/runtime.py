"""SparkSession setup and runtime utilities for checkpointing, partitioning, concurrency and code distribution."""

from __future__ import annotations

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from morrowcast.sources.folders import Folder

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("morrowcast").config(
        map={**SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="morrowcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/morrowcast/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can remove the shuffle files of unreferenced DataFrames.

    Spark only detects them when the driver runs garbage collection, which can take 30 minutes on a mostly idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the shuffle partition count, with a minimum of ``tasks_per_core`` times the default parallelism.

    Spark's default of 200 is intended for clusters, so a local session with no explicit setting uses the minimum.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    return max(
        int(shuffle_partitions), tasks_per_core * spark.sparkContext.defaultParallelism
    )


def repartition_for_compute(
    df: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a step that explodes rows or is CPU-intensive.

    Adaptive query execution (AQE) would coalesce these partitions based on byte size; an explicit partition count
    prevents that. The keys must differ from those of an immediately preceding shuffle, or Spark removes this
    repartition and coalesces the partitions of the earlier shuffle.
    """
    return df.repartition(get_task_count(df.sparkSession, tasks_per_core), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).parent
        # A package loaded from an archive was submitted with --py-files and is already on the executors.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            staging_dir = Folder(spark, new_scratch_path(spark, "code"))
            staging_uri = staging_dir.make()
            archive_name = f"morrowcast-{uuid.uuid4().hex}.zip"
            staging_dir.create(archive_name, buffer.getvalue())
            sc.addPyFile(f"{staging_uri}/{archive_name}")
        _shipped_apps.add(sc.applicationId)
