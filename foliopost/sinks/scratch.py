"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foliopost.folders import SUCCESS_MARKER_OPTIONS, escape_glob, resolve_hadoop_path
from foliopost.session import SMALL_ARROW_BATCH_SETTINGS, session_defaults

# A materialized step is never recomputed, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_enclosing_step: ContextVar[ExitStack | None] = ContextVar(
    "enclosing_step", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
    return checkpoint_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def store_step(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a step's output to a new directory as Parquet, with a ``_SUCCESS`` marker."""
    with session_defaults(
        df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS
    ):
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )


class Scratch:
    """Temporary directory for intermediate tables. Unlike checkpoints, they have size statistics and support pruning.

    When used as a context manager, it deletes the directory on exit, so results must be written elsewhere by then.
    Otherwise a returned DataFrame may still read from the directory, so it is kept until the enclosing ``tidy_step``
    exits or, if there is none, until the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._file_system, self._location = resolve_hadoop_path(spark, self._folder)
        if cleanup_stack := _enclosing_step.get():
            cleanup_stack.push(self)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame to disk and read it back, truncating its lineage."""
        path = f"{self._folder}/{uuid4().hex}"
        store_step(df, path, *partition_by)
        self._file_system.deleteOnExit(self._location)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


@contextmanager
def tidy_step() -> Iterator[None]:
    """On exit, delete the scratch tables of all operators called in the block. Write the block's result elsewhere."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _enclosing_step.reset, _enclosing_step.set(cleanup_stack)
        )
        yield


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted at process exit, along with any client data in it."""
    temp_dir = tempfile.mkdtemp(prefix="foliopost-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
