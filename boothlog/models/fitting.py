"""Parallel model fitting."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Setup = TypeVar("Setup")
Model = TypeVar("Model")


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Setup], Model], fit_inputs: Sequence[Setup]
) -> list[Model]:
    """Fit one model per input concurrently.

    A single fit is a sequence of short jobs, which underutilizes the cluster.
    """
    with ThreadPoolExecutor(len(fit_inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), arg)
            for arg in fit_inputs
        ]
        return [future.result() for future in futures]
