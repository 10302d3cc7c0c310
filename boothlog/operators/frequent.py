"""Find the frequent values (heavy hitters) of a high-cardinality column."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values in at least ``min_share`` of the non-null rows, with their ``count``.

    The result is exact. The first pass counts rows per hash bucket. A value cannot be more frequent
    than its bucket, and at most ``1 / min_share`` buckets are frequent. The second pass counts only
    the values in those buckets, which avoids shuffling nearly all rare values.
    """
    values = df.select(column).where(col(column).isNotNull())
    bucket = pmod(xxhash64(column), lit(math.ceil(128 / min_share)))
    bucket_counts = values.groupBy(bucket.alias("bucket")).count().toPandas()
    threshold = math.ceil(Fraction(str(min_share)) * int(bucket_counts["count"].sum()))
    frequent_buckets = bucket_counts.loc[
        bucket_counts["count"] >= threshold, "bucket"
    ].tolist()
    value_counts = values.where(bucket.isin(frequent_buckets)).groupBy(column).count()
    return value_counts.where(col("count") >= threshold)
