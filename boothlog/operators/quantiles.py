"""Exact order statistics for integer measurements, such as durations in seconds.

Rows are first aggregated into a histogram. Later steps process one row per distinct value in each
group, so their input is bounded by the range of the measurement rather than the row count.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile
from pyspark.sql.types import StructType

_CLIPPING_COLUMNS = "count bigint, passes int, kept bigint, mean double, stddev double"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null ``count`` and each named, interpolated quantile per group."""
    percentiles = percentile(value_col, list(quantiles.values()), col("count"))
    return (
        _histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def median_and_mad(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and median absolute deviation (``mad``) per group."""
    median = percentile(value_col, 0.5, col("count")).over(Window.partitionBy(*keys))
    abs_deviation = F.abs(col(value_col) - col("median"))
    return (
        _histogram(df, keys, value_col)
        .withColumn("median", median)
        .groupBy(*keys, "median")
        .agg(percentile(abs_deviation, 0.5, col("count")).alias("mad"))
    )


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int = 3
) -> DataFrame:
    """Drop values beyond ``sigmas`` standard deviations from the group mean, until convergence.

    Returns the original ``count``, the number of ``passes`` that removed outliers, and the count,
    mean and population standard deviation of the rest as ``kept``, ``mean`` and ``stddev``. Bounds
    are checked in integer arithmetic, so rounding never drops a value exactly on a bound.
    """

    def clip_group(histogram: pa.Table) -> pa.Table:
        bins = list(
            zip(histogram[value_col].to_pylist(), histogram["count"].to_pylist())
        )
        initial_count = sum(weight for _, weight in bins)
        passes = 0
        while True:
            count = sum(weight for _, weight in bins)
            total = sum(weight * x for x, weight in bins)
            scaled_variance = (
                count * sum(weight * x * x for x, weight in bins) - total**2
            )
            threshold = sigmas**2 * scaled_variance
            inliers = [
                (x, weight)
                for x, weight in bins
                if (count * x - total) ** 2 <= threshold
            ]
            if len(inliers) == len(bins):
                break
            bins, passes = inliers, passes + 1
        result = {
            "count": [initial_count],
            "passes": pa.array([passes], pa.int32()),
            "kept": [count],
            "mean": [total / count],
            "stddev": [scaled_variance**0.5 / count],
        }
        return pa.table({key: histogram[key][:1] for key in keys} | result)

    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_CLIPPING_COLUMNS)]
    )
    return (
        _histogram(df, keys, value_col).groupBy(*keys).applyInArrow(clip_group, schema)
    )


def _histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
