"""Skew-tolerant ordered operations within the groups of a log.

A group is one log file, section or user. A window partitioned by group is the cheapest plan, but
it processes each group in a single task. :func:`apply_per_group` therefore counts the rows in each
group first and builds two plans:

* normal-sized groups use plain windows, which all share one shuffle;
* large groups are split into blocks. Each block is aggregated to one row, a prefix scan runs over
  those rows, and the result is prepended to each block as its initial state.

Both plans return the same rows. The second reads its input twice, so each step first materializes
that input in the shared directory; otherwise the work would double with every chained step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count_if,
    floor,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from boothlog.functions.clock import SECONDS_PER_MINUTE, epoch_seconds, floor_to
from boothlog.operators.folds import Fold, previous_value
from boothlog.operators.joins import join_group_aggregates
from boothlog.session import shuffle_partitions, estimate_task_count
from boothlog.sources.scratch import stage

MAX_WINDOW_ROWS_SETTING = "spark.boothlog.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 100_000

# Broadcast the key hashes of up to this many large groups to avoid a shuffle join.
MAX_BROADCAST_UNITS = 1_000_000


def max_window_rows(spark: SparkSession) -> int:
    """Return the maximum number of a group's rows allowed in a single window partition."""
    return int(spark.conf.get(MAX_WINDOW_ROWS_SETTING, str(DEFAULT_MAX_WINDOW_ROWS)))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to small and large groups separately, using a suitable plan for each.

    ``transform`` must treat groups independently. Eagerly runs one count job over the key columns.
    """
    max_rows = max_window_rows(df.sparkSession)
    group_sizes = df.groupBy(*keys).count()
    is_large = col("count") > max_rows
    num_large_groups, *row_counts = group_sizes.agg(
        count_if(is_large),
        *(
            zeroifnull(F.sum(when(cond, col("count"))))
            for cond in (~is_large, is_large)
        ),
    ).first()
    small_tasks, large_tasks = (
        estimate_task_count(df.sparkSession, count) for count in row_counts
    )
    small_spec = GroupSpec(
        tuple(keys), split=False, block_rows=max_rows, tasks=small_tasks
    )
    large_spec = GroupSpec(
        tuple(keys), split=True, block_rows=max_rows, tasks=large_tasks
    )
    if not num_large_groups:
        return transform(df, small_spec)

    # A hash collision with a large group is harmless: the small group is just split unnecessarily.
    key_hash = xxhash64(*keys)
    large_groups = stage(
        group_sizes.filter(is_large).select(key_hash.alias("_long_unit")),
        "long-unit-list",
    )
    if num_large_groups <= MAX_BROADCAST_UNITS:
        large_groups = broadcast(large_groups)
    small_df, large_df = (
        df.join(large_groups, key_hash == col("_long_unit"), how)
        for how in ("anti", "semi")
    )
    return transform(small_df, small_spec).unionByName(transform(large_df, large_spec))


@dataclass(frozen=True)
class GroupSpec:
    """The grouping keys, and whether groups must be split into blocks.

    ``tasks`` is the number of partitions for these groups' rows, if the row count is known.
    """

    keys: tuple[str, ...]
    split: bool
    block_rows: int = DEFAULT_MAX_WINDOW_ROWS
    tasks: int | None = None

    def within(self, *keys: str) -> GroupSpec:
        """Return a spec for the subgroups defined by the additional keys."""
        return replace(self, keys=(*self.keys, *keys))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition unsplit groups by key so that different subgroupings share one shuffle."""
        if self.split:
            return df
        if self.tasks is None:
            return df.repartition(*self.keys)
        return df.repartition(self.tasks, *self.keys)

    def deal(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition large groups by fine-grained keys to keep task sizes bounded."""
        if not self.split or self.tasks is None:
            return df
        return df.repartition(self.tasks, *partition_cols)

    def by_position(self, position_col: str, backward: bool = False) -> Ordering:
        """Order by an integer column that is unique within a group, except for duplicate rows."""
        sort_key = bitwise_not(position_col) if backward else col(position_col)
        return Ordering(self, by=(sort_key,), blocks=(self.block_of(sort_key),))

    def by_time(self, time: str, position_col: str) -> Ordering:
        """Order by time, nulls first, breaking ties by position."""
        by = (col(time), col(position_col))
        return Ordering(self, by, blocks=(_minute(time), by[0], self.block_of(by[1])))

    def by_instant(self, time: str, sequence_no: Column | None = None) -> AsOfOrdering:
        """Order by time, nulls first, including timestamp ties in each row's window frame."""
        return AsOfOrdering(
            self, time, lit(None).cast("long") if sequence_no is None else sequence_no
        )

    def block_of(self, position: Column) -> Column:
        """Return the block index of a position when its group is split."""
        return floor(position / self.block_rows)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if self.split:
            return join_group_aggregates(df, self.keys, aggregates, tasks=self.tasks)
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )


@dataclass(frozen=True, eq=False)
class Ordering:
    """A strict ordering of the rows within each group.

    ``blocks`` are the expressions a large group may be split on, from coarse to fine. As a tuple,
    they must be non-decreasing in ``by`` order.
    """

    units: GroupSpec
    by: tuple[Column, ...]
    blocks: tuple[Column, ...]

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate by position; rows that share a position must be exact duplicates."""
        if self.units.split:
            return self.units.deal(df, df.columns).distinct()
        position = self.by[-1]
        flagged = self.scan(
            df, _is_copy=previous_value(position).then(position.eqNullSafe)
        )
        return flagged.filter(~col("_is_copy")).drop("_is_copy")

    def scan(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add one column per fold."""
        inputs = df.withColumns({name: fold.value for name, fold in folds.items()})
        blocks = {}
        if self.units.split:
            blocks = {
                f"_block{level}": block for level, block in enumerate(self.blocks)
            }
            inputs = stage(inputs, "long-units").withColumns(blocks)
        folded = _fold_blocks(inputs, self.units, list(blocks), self.by, folds)
        return _finalize_folds(folded, folds).drop(*blocks)


@dataclass(frozen=True, eq=False)
class AsOfOrdering:
    """An ordering where each row's frame covers its group up to and including its own timestamp.

    Rows with a non-null ``notice_no`` are lookup rows: like the right side of an as-of join, they
    supply values to the other rows and are excluded from the result. Among lookup rows with the
    same timestamp, the one with the highest ``notice_no`` is the latest.
    """

    units: GroupSpec
    time: str
    notice_no: Column

    def scan(self, df: DataFrame, **folds: Fold) -> DataFrame:
        """Add one column per fold and drop the lookup rows."""
        if not all(fold.inclusive for fold in folds.values()):
            raise ValueError(
                "rows with equal times have no order, so every fold must be inclusive"
            )
        keys = self.units.keys
        time = col(self.time)
        sequence_no = col("_notice_no")
        values = {name: fold.value for name, fold in folds.items()}
        inputs = df.withColumns({"_notice_no": self.notice_no, **values})

        def fold_timestamps(summaries: DataFrame) -> DataFrame:
            bucketed = stage(summaries, "instants").withColumn(
                "_minute", _minute(self.time)
            )
            return _fold_blocks(bucketed, self.units, ["_minute"], [time], folds).drop(
                "_minute"
            )

        if self.units.split:
            # A stuck clock can give any number of rows one timestamp; only a join can spread them.
            aggs = {
                name: fold.collapse(col(name), sequence_no)
                for name, fold in folds.items()
            }
            folded = join_group_aggregates(
                inputs, [*keys, self.time], aggs, fold_timestamps, self.units.tasks
            )
        else:
            folded = _apply_window_folds(
                inputs, keys, [time, sequence_no.asc_nulls_last()], folds
            )
        return _finalize_folds(folded.filter(sequence_no.isNull()), folds).drop(
            "_notice_no"
        )


def _minute(time: str) -> Column:
    return floor_to(epoch_seconds(time), SECONDS_PER_MINUTE)


def _finalize_folds(df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    return df.withColumns(
        {name: fold.finish(col(name)) for name, fold in folds.items()}
    )


def _fold_blocks(
    df: DataFrame,
    group_spec: GroupSpec,
    blocks: Sequence[str],
    by: Sequence[Column],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Replace each fold's input column with its result, limiting window partitions to one block."""
    keys = group_spec.keys
    partitioned = group_spec.deal(df, [*keys, *blocks])
    if not blocks:
        return _apply_window_folds(partitioned, keys, by, folds)

    # Wrap the sort keys in a struct so null positions are ordered rather than skipped.
    position = struct(*by)
    summaries = partitioned.groupBy(*keys, *blocks).agg(
        *(
            fold.collapse(col(name), position).alias(name)
            for name, fold in folds.items()
        )
    )
    exclusive_folds = {
        name: replace(fold, inclusive=False) for name, fold in folds.items()
    }
    initial_states = _fold_blocks(
        summaries, group_spec, blocks[:-1], [col(blocks[-1])], exclusive_folds
    )
    seeded = df.withColumn("_is_row", lit(True)).unionByName(
        initial_states.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    # An explicit partition count stops adaptive query execution from coalescing the blocks again.
    num_partitions = max(group_spec.tasks or 1, shuffle_partitions(df.sparkSession))
    repartitioned = seeded.repartition(num_partitions, *keys, *blocks)
    folded = _apply_window_folds(
        repartitioned, [*keys, *blocks], [col("_is_row"), *by], folds
    )
    return folded.filter("_is_row").drop("_is_row")


def _apply_window_folds(
    df: DataFrame,
    partition_cols: Sequence[str],
    by: Sequence[Column],
    folds: Mapping[str, Fold],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*by)
    results = {name: fold.advance(col(name), window) for name, fold in folds.items()}
    return df.withColumns(results)
