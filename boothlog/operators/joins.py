"""Joins on nullable or skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from boothlog.session import shuffle_partitions
from boothlog.sources.scratch import stage

# Number of consecutive rows that share a salt, so a small group needs only one or two salts.
_ROWS_PER_SALT = 4_096
_SALTS_PER_TASK = 16


def null_safe_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join like ``USING (keys)``, treating null keys as equal, as ``GROUP BY`` does.

    Each side gets its own shuffle, even if it has just been grouped by the join keys. This plan
    shape lets adaptive query execution (AQE) split a skewed key across many tasks when the other
    side is too large to broadcast.

    If ``tasks`` is set, the join runs in at least that many tasks, which suits keys without skew.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    other = other.withColumnsRenamed(key_aliases)
    if tasks is None:
        condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
    else:
        # A null-safe comparison would add a shuffle. Struct equality also treats nulls as equal.
        left_key = struct(*keys)
        right_key = struct(
            *(col(alias).alias(key) for key, alias in key_aliases.items())
        )
        df = df.repartition(tasks, left_key)
        other = other.repartition(tasks, right_key)
        condition = [left_key == right_key]
    return df.join(other, condition, how).drop(*key_aliases.values())


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame] = lambda aggregated: aggregated,
    tasks: int | None = None,
) -> DataFrame:
    """Join each group's aggregates back to its rows, tolerating arbitrary key skew.

    The join is salted, and a group's aggregates are replicated once per salt assigned to its rows.
    ``transform`` is applied to the aggregates (one row per group) before the join. ``tasks`` is the
    number of partitions to use, if the row count is known.
    """
    salted = _add_salt(df)
    partitioned = salted if tasks is None else salted.repartition(tasks, *keys, "_salt")
    aggregated = partitioned.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items()),
        collect_set("_salt").alias("_salt"),
    )
    replicated = transform(aggregated).withColumn("_salt", explode("_salt"))
    joined = null_safe_join(
        salted.drop(*aggregates), replicated, [*keys, "_salt"], "left", tasks
    )
    return joined.drop("_salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key, salting to tolerate arbitrary key skew."""
    salted = _add_salt(df)
    replicated = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], "left").drop("_salt")


def _add_salt(df: DataFrame) -> DataFrame:
    """Add a ``_salt`` column and materialize the result so retried tasks see the same salts."""
    num_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    chunk_id = call_function("div", monotonically_increasing_id(), lit(_ROWS_PER_SALT))
    return stage(
        df.withColumn("_salt", pmod(xxhash64(chunk_id), lit(num_salts))), "salted"
    )
