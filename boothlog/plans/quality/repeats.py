"""Duplicate events across lines or files, e.g. first-round events in a second-round log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    dense_rank,
    desc,
    isnull,
    least,
    row_number,
    struct,
    when,
)

from boothlog.operators.overlap import compute_set_overlaps
from boothlog.operators.units import GroupSpec, apply_per_group

EVENT_KEY = ("operation_id", "some_id", "datetime")


def unique_log_events(log: DataFrame) -> DataFrame:
    """Deduplicate the log to one line per event, with the number of source lines in ``copies``.

    Keeps the first line from the file whose name sorts last, which is the later round's file. A
    line without a hash cannot be matched to others and is treated as a separate event.
    """

    def deduplicate(rows: DataFrame, group_spec: GroupSpec) -> DataFrame:
        dedup_fn = (
            _deduplicate_by_aggregate if group_spec.split else _deduplicate_by_window
        )
        return dedup_fn(_with_own_line(rows)).select(*log.columns, "copies")

    return apply_per_group(log, ["some_id"], deduplicate)


def deduplicate_event_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate derived lines as in :func:`unique_log_events`, evaluating the input only once."""
    return _deduplicate_by_aggregate(_with_own_line(lines)).select(*lines.columns)


def _with_own_line(rows: DataFrame) -> DataFrame:
    fallback_key = when(isnull("operation_id"), struct("log_file_name", "line_no"))
    return rows.withColumn("own_line", fallback_key)


def _deduplicate_by_window(rows: DataFrame) -> DataFrame:
    """Deduplicate in one shuffle, for serials with too few rows to have skewed event keys."""
    event_window = Window.partitionBy(*EVENT_KEY, "own_line")
    rank_window = event_window.orderBy(desc("log_file_name"), "line_no")
    ranks = {
        "place": row_number().over(rank_window),
        "line": dense_rank().over(rank_window),
    }
    copy_count = F.max("line").over(event_window).cast("long")
    return rows.withColumns(ranks).withColumn("copies", copy_count).filter("place = 1")


def _deduplicate_by_aggregate(rows: DataFrame) -> DataFrame:
    """Deduplicate in two shuffles, combining duplicates map-side before each."""
    dedup_key = [*EVENT_KEY, "own_line"]
    value_columns = [
        name for name in rows.columns if name not in (*dedup_key, "log_file_name")
    ]
    sortable_row = struct(
        "log_file_name", bitwise_not("line_no").alias("earliness"), *value_columns
    )
    return (
        rows.distinct()
        .groupBy(*dedup_key)
        .agg(F.max(sortable_row).alias("kept"), count("*").alias("copies"))
        .select(*EVENT_KEY, "kept.*", "copies")
    )


def overlapping_logs(log: DataFrame) -> DataFrame:
    """Return pairs of logs that share events, with the overlap as a fraction of the smaller log."""
    events = log.select("log_file_name", *EVENT_KEY).dropna()
    pairs = compute_set_overlaps(events, "log_file_name").toDF(
        "file_a", "file_b", "events_a", "events_b", "shared_events"
    )
    return pairs.withColumn(
        "containment", col("shared_events") / least("events_a", "events_b")
    )
