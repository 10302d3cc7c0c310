"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boothlog.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='boothlog-')}")
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the scratch root, deleted on scope or application exit."""
    path = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Intended for long-running applications."""
    created_paths: list[str] = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_paths:
            folders.remove_temp_folder(spark, path)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, for reuse or to truncate its lineage."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
