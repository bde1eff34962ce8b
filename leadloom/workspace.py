"""Intermediate tables, stored in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.filesystem import remove_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths created in the innermost active temporary_steps scope.
_active_scope: ContextVar[list[str] | None] = ContextVar("open_block", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/leadloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path under the checkpoint directory."""
    return output_dir or new_temp_path(spark, "output")


def _write_checkpoint(rows: DataFrame, block: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    if block is not None:
        block.append(path)
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and return a DataFrame that reads them back.

    Unlike caching, this truncates the lineage and survives executor loss. Parquet also enables
    column pruning downstream and gives the optimizer accurate size statistics.
    """
    return _write_checkpoint(rows, _active_scope.get())


def replace_materialized(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, and delete the files backing ``previous``."""
    materialized = materialize(rows)
    remove_folder(previous.sparkSession, _materialized_paths.pop(previous))
    return materialized


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that, on exit, deletes the tables :func:`materialize` created inside it.

    Yields a function that materializes a result so that it outlives the scope. Scopes can be
    nested: a result retained by an inner scope is owned by the enclosing one.
    """
    parent_scope = _active_scope.get()
    created_paths = []
    token = _active_scope.set(created_paths)
    try:
        yield partial(_write_checkpoint, block=parent_scope)
    finally:
        _active_scope.reset(token)
        for path in created_paths:
            remove_folder(spark, path)


def releases_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in :func:`temporary_steps`. The job must return one of its stored outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_steps(spark):
            return job(spark, *args, **kwargs)

    return wrapper
