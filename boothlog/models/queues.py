"""Queue wait time estimation from logs that only record when voters were served.

Voters who are served back to back form a busy period. With Poisson arrivals, the arrival rate
cancels out once the period's size is known: the mean wait in a period of ``n`` equal service times
is ``(Q(n) - 1) / 2`` service times, where ``Q`` is Ramanujan's function. (This is the parking
problem; see Flajolet, Poblete and Viola, "On the Analysis of Linear Probing Hashing", 1998.)
Variable service times have the same effect as scaling the period by ``1 + variance / mean^2``.

Voters who line up before the polls open wait longer than that, so the estimate comes with an upper
bound derived from the log: the wait if all voters in a period had arrived when it began.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from boothlog.functions.clock import epoch_seconds
from boothlog.functions.text import fix_mojibake
from boothlog.operators.segments import seconds_since_previous, segment_opened_by
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import per_log
from boothlog.plans.process.flow import is_back_to_back
from boothlog.plans.votes.extraction import ANNOUNCED_SECTION_KEY
from boothlog.plans.votes.file_order import vote_timeline


def estimate_queue_wait(log: DataFrame) -> DataFrame:
    """Estimate how many voters queued and for how long, per announced section and day.

    ``mean_wait_seconds`` is the estimated mean over all voters, ``peak_wait_seconds`` the highest
    mean of any busy period, and ``mean_wait_limit_seconds`` the upper bound on the overall mean.
    Mojibake is repaired first.
    """
    metric_cols = ["votes", "service_seconds", "mean_wait", "wait_limit"]
    # A second-round file repeats the first round, so deduplicate busy periods across files.
    periods = (
        _find_busy_periods(log.withColumn("operation", fix_mojibake(col("operation"))))
        .groupBy(*ANNOUNCED_SECTION_KEY, "started_at")
        .agg(F.max(struct(*metric_cols)).alias("period"))
        .select(
            *ANNOUNCED_SECTION_KEY, to_date("started_at").alias("vote_date"), "period.*"
        )
    )
    votes = F.sum("votes")
    return periods.groupBy(*ANNOUNCED_SECTION_KEY, "vote_date").agg(
        votes.alias("votes"),
        (votes - count("*")).alias("queued_votes"),
        F.max("votes").alias("longest_run"),
        (F.sum("service_seconds") / votes).alias("mean_service_seconds"),
        (F.sum(col("mean_wait") * col("votes")) / votes).alias("mean_wait_seconds"),
        F.max("mean_wait").alias("peak_wait_seconds"),
        (F.sum("wait_limit") / votes).alias("mean_wait_limit_seconds"),
    )


@per_log
def _find_busy_periods(log: DataFrame, logs: GroupSpec) -> DataFrame:
    ordering = logs.by_position("vote_no")
    valid_votes = vote_timeline(log, logs, with_section=True).filter(
        col("service_seconds") >= 0
    )
    # ``turn`` is the interval between service starts: how long one voter blocks the next.
    with_intervals = ordering.scan(valid_votes, turn=seconds_since_previous("typed_at"))
    is_queued = (is_back_to_back() & (col("turn") >= 0)).eqNullSafe(True)
    with_periods = ordering.scan(
        with_intervals, period_no=segment_opened_by(~is_queued)
    )

    interval = when(is_queued, col("turn"))
    period_size = count("*")
    variability = 1 + zeroifnull(try_divide(var_pop(interval), avg(interval) ** 2))
    intervals_waited = (_ramanujan_q(1 + (period_size - 1) * variability) - 1) / 2
    start = epoch_seconds("typed_at")
    max_total_wait = F.sum(start) - period_size * F.min(start)
    return with_periods.groupBy(
        "log_file_name", "period_no", *ANNOUNCED_SECTION_KEY
    ).agg(
        F.min("typed_at").alias("started_at"),
        period_size.alias("votes"),
        F.sum("service_seconds").alias("service_seconds"),
        least(avg(interval) * intervals_waited, max_total_wait / period_size).alias(
            "mean_wait"
        ),
        max_total_wait.alias("wait_limit"),
    )


def _ramanujan_q(n: Column) -> Column:
    """Approximate ``Q(n)`` by its asymptotic series, accurate to 0.2 percent for ``n >= 2``."""
    return sqrt(math.pi * n / 2) - 1 / 3 + sqrt(math.pi / (2 * n)) / 12 - 4 / (135 * n)
