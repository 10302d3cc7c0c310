"""Reconcile completed votes with the statistics and recover those lost to encoding errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from boothlog.functions.text import fix_mojibake
from boothlog.plans.logs import is_step_message
from boothlog.plans.votes.statistics import STATE_KEY, VOTE_KEY, with_vote_key


def explain_missed_votes(votes: DataFrame) -> DataFrame:
    """Break down the extracted ``completions`` per round and state into disjoint categories:

    * ``unattributed``: the round, zone or section is unknown;
    * ``undated``: the timestamp is null;
    * ``repeated``: same vote ID and timestamp as another, e.g. a duplicate line;
    * ``collided``: same vote ID as another but a different timestamp, e.g. from a spare terminal;
    * ``untimed``: the only timestamped row of its vote, which therefore has no booth duration;
    * ``counted``: counted as a completed vote of its section.

    Dropping ``repeated`` rows is correct. The other losses are the shortfall against the official
    count.
    """
    done_at = when(is_step_message("DONE"), col("datetime"))
    counts_by_vote = (
        with_vote_key(votes)
        .groupBy(*VOTE_KEY)
        .agg(
            count_if(is_step_message("DONE")).alias("completions"),
            count(done_at).alias("dated"),
            countDistinct(done_at).alias("times"),
            count("datetime").alias("dated_rows"),
        )
    )
    is_attributed = (
        isnotnull("NR_TURNO") & (col("NR_ZONA") != "") & (col("NR_SECAO") != "")
    )

    def sum_attributed(value: Column) -> Column:
        return F.sum(when(is_attributed, value.cast("long")).otherwise(0))

    completions = col("completions")
    dated_count = col("dated")
    distinct_times = col("times")
    return (
        counts_by_vote.filter(completions > 0)
        .groupBy(*STATE_KEY)
        .agg(
            F.sum(completions).alias("completions"),
            (F.sum(completions) - sum_attributed(completions)).alias("unattributed"),
            sum_attributed(completions - dated_count).alias("undated"),
            sum_attributed(dated_count - distinct_times).alias("repeated"),
            sum_attributed(greatest(distinct_times - 1, lit(0))).alias("collided"),
            sum_attributed((distinct_times > 0) & (col("dated_rows") == 1)).alias(
                "untimed"
            ),
            sum_attributed((distinct_times > 0) & (col("dated_rows") > 1)).alias(
                "counted"
            ),
        )
    )


def repair_garbled_logs(log: DataFrame) -> DataFrame:
    """Fix mojibake from UTF-8 files in the typed log and flag the changed rows as ``repaired``.

    These files convert without errors, but their accented messages no longer match any pattern,
    so their votes lose their section and their first steps.
    """
    message = col("operation")
    restored = fix_mojibake(message)
    return log.withColumns(
        {"operation": restored, "repaired": ~restored.eqNullSafe(message)}
    )
