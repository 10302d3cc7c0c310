"""Line-level log annotations for manual inspection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from boothlog import schemas
from boothlog.functions.text import classify
from boothlog.operators.folds import forward_fill
from boothlog.operators.segments import alternating_number, seconds_since_previous
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    PHASE_MESSAGES,
    apply_per_log,
    is_vote_message,
    per_log,
    is_step_message,
)
from boothlog.plans.metadata.header import header_aggregates, is_header_candidate
from boothlog.session import shuffle_partitions
from boothlog.sources.scratch import stage

PREVIEW_LINES = 10

_LINE_KEY = ("log_file_name", "line_no")
_LINE_COLUMNS = (*_LINE_KEY, *schemas.LOG_LINE.names)
_HEADER_COLUMNS = ("municipio", "secao", "zona", "turno", "modelo")
_SMALL_MATCH_THRESHOLD = 8
_MATCHES_PER_CHUNK = 1_024


def mark_log_votes(log: DataFrame) -> DataFrame:
    """Return vote lines from all applications, with the log header and a 1/2 marker in ``op_id``.

    ``AWAIT`` lines (waiting for a voter) alternate between markers 1 and 2. Each line yields one
    row per ``AWAIT`` line with the same hash. Unmatched lines get a forward-filled marker from the
    last matched line.

    Matches are exploded only at the end. Lines with many matches are first split into chunks and
    repartitioned to mitigate skew, since a hash's output can be quadratic in its line count.
    """
    lines = stage(_count_matches(log), "matched")
    is_skewed = col("matches") > _SMALL_MATCH_THRESHOLD
    non_skewed = lines.filter(~is_skewed).withColumn("first", lit(0).cast("long"))
    chunk_starts = sequence(lit(0), col("matches") - 1, lit(_MATCHES_PER_CHUNK))
    skewed = lines.filter(is_skewed).withColumn("first", explode(chunk_starts))
    skewed = skewed.repartition(
        shuffle_partitions(log.sparkSession), *_LINE_KEY, "first"
    )

    chunk_end = least(col("first") + _MATCHES_PER_CHUNK, greatest("matches", lit(1)))
    marker = (
        when(col("matches") == 0, col("carried"))
        .when(col("match") < col("ones"), 1)
        .otherwise(2)
    )
    return (
        non_skewed.unionByName(skewed)
        .withColumn("match", explode(sequence("first", chunk_end - 1)))
        .select(*_LINE_COLUMNS, *_HEADER_COLUMNS, "uf", marker.alias("op_id"))
    )


@per_log
def _count_matches(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Count the ``AWAIT`` lines sharing each vote line's hash, in total and with marker 1."""
    ordering = logs.by_position("line_no")
    lines = ordering.distinct(
        log.filter(is_vote_message() | is_header_candidate()).select(
            *_LINE_COLUMNS, "uf"
        )
    )
    marker = when(col("operation_id").isNotNull(), col("number"))
    with_counts = logs.within("operation_id").with_totals(
        ordering.scan(lines, number=alternating_number(is_step_message("AWAIT"))),
        matches=count(marker),
        ones=count_if(marker == 1),
        last_match=max_by(marker, when(marker.isNotNull(), col("line_no"))),
    )
    filled = ordering.scan(
        with_counts, carried=forward_fill(when(is_vote_message(), col("last_match")))
    )
    with_header = logs.with_totals(
        filled.drop("number", "last_match"), **header_aggregates()
    )
    return with_header.filter(is_vote_message())


@per_log
def event_deltas(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Return deduplicated lines with their phase and seconds since the prior line by timestamp."""
    phase = classify(col("operation"), PHASE_MESSAGES, default="OTHER")
    lines = log.select(
        "log_file_name", "line_no", "datetime", phase.alias("operation_type")
    )
    ordering = logs.by_time("datetime", "line_no")
    return ordering.scan(
        ordering.distinct(lines), delta_time=seconds_since_previous("datetime")
    )


def first_typed_ids(log: DataFrame) -> DataFrame:
    """Return the first ten voter ID entry lines of each log, including those from rehearsals."""
    preview_columns = ("line_no", "datetime", "operation_label_2", "operation_id")
    rank = row_number().over(Window.partitionBy("log_file_name").orderBy("line_no"))

    def select_first_lines(lines: DataFrame, logs: GroupSpec) -> DataFrame:
        return (
            logs.by_position("line_no")
            .distinct(lines)
            .select("log_file_name", rank.alias("rank_no"), *preview_columns)
            .filter(col("rank_no") <= PREVIEW_LINES)
        )

    return apply_per_log(
        log.filter(is_step_message("TYPED")).select("log_file_name", *preview_columns),
        select_first_lines,
    )
