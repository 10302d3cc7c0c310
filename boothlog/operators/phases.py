"""Compute the seconds spent in each phase of a segment.

The time between consecutive rows is attributed to the later row's phase, using a ``lag`` window
over the segment. A heavily skewed segment must not go through a single window partition, so its
rows are first pre-aggregated into one *span* per hour.

Rows with the same timestamp and phase add no duration, so an hour is fully described by its set of
distinct (time, phase) ticks. These sets support map-side aggregation, and at one-second resolution
hold at most 3,600 entries per phase. The window then only adds the gaps between spans.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, xxhash64

from boothlog.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_seconds,
    floor_to,
    ordinal_micros,
    seconds_between,
)
from boothlog.operators.units import GroupSpec

# A tick is encoded as microseconds * MAX_PHASES + phase, so ticks sort by time and then phase.
MAX_PHASES = 16
_TICKS_PER_SECOND = MAX_PHASES * MICROS_PER_SECOND


class MergeableAggregate(NamedTuple):
    """A SQL expression and an aggregate that can merge its partial results: sum, min or max."""

    function: str
    value: str


def compute_phase_durations(
    df: DataFrame,
    segment_spec: GroupSpec,
    time_col: str,
    phase_columns: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return each segment's keys, seconds per phase, ``first_at``, ``last_at`` and ``aggregates``.

    A row's ``phase_no`` is its index into ``phase_columns`` and breaks timestamp ties. A phase's
    duration is null unless one of its timestamped rows follows another timestamped row.
    """
    if len(phase_columns) > MAX_PHASES:
        raise ValueError(f"at most {MAX_PHASES} phases are supported")
    aggregates = {
        "first_at": MergeableAggregate("min", f"`{time_col}`"),
        "last_at": MergeableAggregate("max", f"`{time_col}`"),
        **aggregates,
    }
    agg_exprs = [
        f"{func}({value}) AS `{name}`" for name, (func, value) in aggregates.items()
    ]
    durations = [f"if(phase_no = {n}, _gap, NULL)" for n in range(len(phase_columns))]

    # Spark sorts groups by a prefix of their first key, so put a high-cardinality hash first.
    segment_keys = ["_fingerprint", *segment_spec.keys]
    spans = df.withColumn("_fingerprint", xxhash64(*segment_spec.keys))
    start_col = time_col
    end_col = time_col
    if segment_spec.split:
        spans = _preaggregate_by_hour(
            spans, segment_keys, time_col, len(phase_columns), agg_exprs
        )
        spans = segment_spec.deal(spans, segment_keys)
        start_col, end_col = "first_at", "last_at"
        agg_exprs = [
            f"{agg.function}(`{name}`) AS `{name}`" for name, agg in aggregates.items()
        ]
        durations = [
            f"coalesce(_inside{n} + {s}, _inside{n}, {s})"
            for n, s in enumerate(durations)
        ]

    window = Window.partitionBy(*segment_keys).orderBy(start_col, "phase_no")
    sum_exprs = [
        f"sum({value}) AS `{name}`" for name, value in zip(phase_columns, durations)
    ]
    return (
        spans.withColumn("_gap", seconds_between(lag(end_col).over(window), start_col))
        .groupBy(*segment_keys)
        .agg(*map(expr, sum_exprs + agg_exprs))
        .drop("_fingerprint")
    )


def _preaggregate_by_hour(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    num_phases: int,
    extra_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per segment and hour, with its first phase and seconds per phase."""
    bucketed = df.withColumns(
        {
            "_hour": floor_to(epoch_seconds(time_col), SECONDS_PER_HOUR),
            "_micros": ordinal_micros(col(time_col)),
        }
    )
    agg_exprs = [
        f"sort_array(collect_set(_micros * {MAX_PHASES} + phase_no)) AS _ticks",
        *(
            f"count_if(phase_no = {n} AND _micros IS NOT NULL) AS _rows{n}"
            for n in range(num_phases)
        ),
        *extra_exprs,
    ]
    return (
        bucketed.groupBy(*keys, "_hour")
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", f"get(_ticks, 0) % {MAX_PHASES} AS phase_no")
        .selectExpr("*", *map(_phase_seconds_sql, range(num_phases)))
    )


def _phase_seconds_sql(phase: int) -> str:
    """Build SQL that sums the gaps, in seconds, preceding a phase's ticks.

    The result is null if none of the phase's rows follows another row.
    """
    return f"""
        CASE WHEN _rows{phase} > if(phase_no = {phase}, 1, 0) THEN aggregate(
            sequence(0, size(_ticks) - 1),
            0L,
            (total, i) -> if(
                i > 0 AND _ticks[i] % {MAX_PHASES} = {phase},
                total + _ticks[i] div {_TICKS_PER_SECOND} - _ticks[i - 1] div {_TICKS_PER_SECOND},
                total))
        END AS _inside{phase}"""
