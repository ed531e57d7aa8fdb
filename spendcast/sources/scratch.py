"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table to avoid recomputation when they are reused."""
    return materialize_at(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class ScratchWorkspace:
    """A directory of temporary tables scoped to one computation."""

    spark: SparkSession
    root: str

    def path(self, purpose: str) -> str:
        """Return a unique path in the workspace."""
        return f"{self.root}/{purpose}-{uuid4().hex}"

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` to a table that exists for the lifetime of the workspace.

        The table is read back in the workspace's session, even if ``rows`` is a micro-batch.
        """
        path = self.path(purpose)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchWorkspace]:
    """Yield a scratch workspace that is deleted on exit. Results must be written outside it."""
    root = new_scratch_path(spark, purpose)
    try:
        yield ScratchWorkspace(spark, root)
    finally:
        _delete_directory(spark, root)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` until exit. Unlike a table, this preserves partitioning and ordering."""
    spark = rows.sparkSession
    sc = spark.sparkContext
    root = _get_checkpoint_root(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        _delete_directory(spark, checkpoint_path)


def _delete_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="spendcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()
