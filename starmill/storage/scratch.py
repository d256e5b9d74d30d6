"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the planner accurate
size statistics.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmill.session import default_settings
from starmill.storage.filesystem import Folder

_CACHED_PLAN_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if shared_dir:
        return f"{shared_dir.rstrip('/')}/starmill-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="starmill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    folder = _scratch_scope.get() or Folder(spark, checkpoint_root(spark))
    return folder.child(folder.reserve(label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside this block on exit.

    Directories created outside a scope are kept, because a returned DataFrame may still read them.
    """
    folder = Folder(spark, checkpoint_root(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard_own(keep=set())


def materialize(rows: DataFrame, label: str, **write_options: str) -> DataFrame:
    """Compute `rows` once into a scratch table and return that table."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, label), **write_options
    )


class IterationState:
    """Job state checkpointed once per iteration. Only the latest checkpoint is kept."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, new_scratch_path(spark, label))

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating DataFrames returned by earlier calls."""
        name = self._folder.reserve("pass")
        checkpointed_df = _write_and_read(state_df, self._folder.child(name))
        self._folder.discard_own(keep={name})
        return checkpointed_df

    def discard(self) -> None:
        """Delete the final checkpoint. Call this only after all reads of it have finished."""
        self._folder.discard_own(keep=set())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed."""
    with default_settings(rows.sparkSession, _CACHED_PLAN_REPARTITION_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str, **write_options: str) -> DataFrame:
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
