"""Helpers for managing intermediate tables and job parallelism."""

from __future__ import annotations

import logging
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any

from pyspark import Broadcast, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from lanewise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_cleanup_stack: ContextVar[ExitStack] = ContextVar("cleanup")


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lanewise-")


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single process may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _local_temp_folder()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new shared folder path."""
    folder = output_dir.rstrip("/") if output_dir else shared_folder(spark, "output")
    _log.info("Files go to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing ``intermediates`` block exits.

    Outside such a block, the folder is deleted on application exit.
    """
    folder = shared_folder(spark, "intermediate")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if cleanup := _cleanup_stack.get(None):
        cleanup.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return folder


def materialize(
    frame: DataFrame, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write ``frame`` as Parquet to a folder from ``create_scratch_folder`` and read it back.

    Unlike a cache, the table survives executor loss, so all downstream consumers see the same rows.
    ``options`` are passed to the Parquet writer.
    """
    path = f"{create_scratch_folder(frame.sparkSession)}/table"
    frame.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def intermediates() -> Iterator[ExitStack]:
    """Open a scope that cleans up its intermediate tables on exit, so its result must not be a DataFrame."""
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            yield cleanup
        finally:
            _cleanup_stack.reset(token)


def persist_on_disk(frame: DataFrame) -> DataFrame:
    """Persist ``frame`` on executor disks until the enclosing ``intermediates`` block exits.

    Lost partitions are recomputed, so ``frame`` must be deterministic.
    Outside such a block this is a no-op, because nothing would unpersist the data.
    """
    if cleanup := _cleanup_stack.get(None):
        cleanup.callback(frame.persist(StorageLevel.DISK_ONLY).unpersist)
    return frame


@contextmanager
def _build_with_cleanup(build: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of ``build`` and delete its intermediate tables on exit."""
    with intermediates() as cleanup:
        frame = build()
        deferred_cleanup = cleanup.pop_all()
    with deferred_cleanup:
        yield frame


def materialized(frame: DataFrame, **options: Any) -> AbstractContextManager[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block. Other tables created in the block are unaffected."""
    return _build_with_cleanup(partial(materialize, frame, **options))


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the small result of ``build`` and delete its large intermediate tables."""
    with _build_with_cleanup(build) as frame:
        return materialize(frame)


class _PickleByValue:
    """Wrapper that pickles this package's classes by value, where Spark would pickle them by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size so that executors can read it without this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def estimate_task_count(frame: DataFrame) -> int:
    """Return a task count for compute-heavy work: the larger of the default parallelism and the input file count.

    Adaptive query execution sizes partitions by bytes, which would coalesce such work into too few tasks.
    """
    return max(
        frame.sparkSession.sparkContext.defaultParallelism, len(frame._jdf.inputFiles())
    )


def with_columns_evaluated_once(frame: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    Spark inlines a regular column's expression into every filter and array lambda that references it.
    That can repeat an expensive parse, or turn one pass over an array into one pass per element.
    """
    passthrough_columns = (f"`{name}`" for name in frame.columns if name not in columns)
    fields = ", ".join(f"`{name}`" for name in columns)
    return frame.withColumns(columns).selectExpr(
        *passthrough_columns, f"inline(array(struct({fields})))"
    )
