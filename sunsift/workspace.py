"""Helpers for intermediate results that survive executor loss and for concurrent Spark actions."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sunsift.sources.folders import Folder

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_LIBRARY_ARCHIVE = "sunsift-sources.zip"
_ship_library_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder that is removed
    when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(Folder(spark, configured_dir).uri):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="sunsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors so Python workers can import it without installation."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        imported_from_archive = not package_dir.is_dir()
        if imported_from_archive or any(
            name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, get_shared_folder(spark))
        folder.publish(_LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_LIBRARY_ARCHIVE}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in a streaming job."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that Spark has accurate size statistics.

    Use this for a join side that is usually far smaller than Spark estimates. It is then broadcast
    if it fits, avoiding an unnecessary shuffle of the other side. Pass ``session`` to read the
    result in a different session.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def collect_aggregates(rows: DataFrame, *aggregates: Column) -> list[Any]:
    """Collect small global aggregates of ``rows`` in a single pass, without a shuffle.

    Every column of ``rows`` is read, so select the needed ones first.
    """
    observation = Observation()
    metrics = (
        aggregate.alias(f"value_{index}") for index, aggregate in enumerate(aggregates)
    )
    rows.observe(observation, *metrics).write.format("noop").mode("append").save()
    return list(observation.get.values())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle.

    Returns the results in order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
