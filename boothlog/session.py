"""Spark session configuration and tuning helpers for the jobs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE coalesces shuffle partitions, picks broadcast joins by runtime size and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most stages, so reuse generated code to avoid recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

TASK_ROWS_SETTING = "spark.boothlog.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Below this row count, another task is not worth the launch overhead, even on an idle core.
_MIN_TASK_ROWS = 50_000


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. Set master and sizing in ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed when each task must hold its rows in memory.

    AQE sizes partitions by compressed bytes. Log lines compress tenfold in a shuffle, so it would
    assign millions of them to a single task.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return max(math.ceil(row_count / rows_per_task), min_parallelism, 1)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings, skipping any that are already set on the session."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)
