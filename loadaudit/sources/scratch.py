"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from loadaudit.session import unless_set
from loadaudit.sources.store import Store

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="loadaudit-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/loadaudit/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a unique path in the shared folder."""
    return location or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, location: str | None) -> Store:
    """Open the store at the path returned by ``resolve_output_folder``."""
    return Store(spark, resolve_output_folder(spark, location))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialize to a temporary Parquet table that is deleted when Spark exits.

    A checkpoint inherits its plan's size estimate, which multiplies with every join, whereas a
    table gives the optimizer its actual size. This matters for iterative jobs and for small aggregates
    of large tables, which Spark can then broadcast to avoid shuffling the other side of a join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if cleanup := _cleanup.get():
        cleanup.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_staging() -> Iterator[None]:
    """Delete tables staged within this block when it exits. Intended for long-running processes."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def run_staged_job(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job with multiple staged steps, stage its result and delete all intermediate data.

    Each step's shuffle files are deleted once it is written; intermediate tables are deleted at the end.
    """
    outer_context = copy_context()
    with short_lived_staging(), unless_set(
        SparkSession.active(), _SHUFFLE_CLEANUP_CONF
    ):
        return outer_context.run(staged, job())
