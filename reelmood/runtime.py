"""Cluster utilities: shared storage, reliable checkpoints and code distribution."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmood.sources.storage import Location, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Per-core budget of feature rows cached in memory, shared by all concurrent jobs.
CACHED_ROWS_PER_CORE = 200_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_lock = threading.RLock()
_local_folders: dict[str, str] = {}
_shipped_app_ids: set[str] = set()


def get_shared_folder(spark: SparkSession) -> Location:
    """The library's part of the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_local_temp_folder(spark)
    return Location(spark, root) / "reelmood"


def new_staging_folder(spark: SparkSession) -> Location:
    """Return a unique staging location under the shared folder."""
    return get_shared_folder(spark) / "runs" / generate_unique_name()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory under the shared folder, unless one is already set."""
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(
                (get_shared_folder(spark) / "checkpoints").path
            )


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`stage`, but write Parquet, which is far more compact for text and tokens.

    Spark's ContextCleaner does not track these files, so they remain in the shared folder.
    """
    spark = df.sparkSession
    path = new_staging_folder(spark).path
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(
    df: DataFrame, observation: Observation, *metrics: Column
) -> DataFrame:
    """Return ``df`` with ``observation`` attached to collect ``metrics`` on the first action.

    In Spark 4.1, a session is no longer serialisable once it has had an observation, which breaks
    scoring for fitted models with a summary. To avoid this, ``df`` is rebound to a cloned session.
    """
    spark = df.sparkSession
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    rebound_jdf = dataset_cls.ofRows(
        spark._jsparkSession.cloneSession(), df._jdf.logicalPlan()
    )
    return DataFrame(rebound_jdf, spark).observe(observation, *metrics)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    package = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was imported from an archive Spark already ships.
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = (
            get_shared_folder(spark)
            / "code"
            / f"{package.name}-{generate_unique_name()}.zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.uri())
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast a value of bounded size, shipping the library so Python workers can unpickle it."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_job_concurrency(spark: SparkSession, num_rows: int) -> int:
    """Return how many jobs to run concurrently when each caches its own ``num_rows`` rows."""
    max_cached_rows = spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
    return max(1, min(MAX_CONCURRENT_JOBS, max_cached_rows // max(num_rows, 1)))


def _get_local_temp_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    with _lock:
        if sc.applicationId not in _local_folders:
            _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="reelmood-")
        return _local_folders[sc.applicationId]
