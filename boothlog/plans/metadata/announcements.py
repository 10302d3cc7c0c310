"""Extract metadata announcements and track the effective values through each log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from boothlog.functions.text import contains_any_keyword
from boothlog.operators.folds import forward_fill, previous_value
from boothlog.operators.segments import segment_opened_by
from boothlog.operators.units import GroupSpec
from boothlog.plans.logs import (
    FILE_NAME_TAGS,
    is_election_application,
    extract_file_name_tag,
    per_log,
)
from boothlog.vocabulary import ANNOUNCEMENTS


def is_announcement() -> Column:
    """Return whether the line contains an announcement keyword, with or without a value."""
    return is_election_application() & contains_any_keyword(
        col("operation"), ANNOUNCEMENTS
    )


def metadata_announcements(log: DataFrame) -> DataFrame:
    """Return one row per line and matched keyword, with ``''`` if no value can be parsed."""
    tag_structs = [
        struct(
            lit(tag.name).alias("tag"),
            tag.announced(col("operation")).alias("tag_value"),
        )
        for tag in ANNOUNCEMENTS
    ]
    return (
        log.filter(is_announcement())
        .select("log_file_name", "line_no", "datetime", inline(array(*tag_structs)))
        .filter(col("tag_value").isNotNull())
        .select("log_file_name", "line_no", "tag", "datetime", "tag_value")
        .distinct()
    )


@per_log
def fill_metadata_in_file_order(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Deduplicate lines and forward-fill each metadata tag in file order."""
    order = logs.by_position("line_no")
    announcement = when(is_announcement(), col("operation")).alias("announcement")
    lines = order.distinct(log.select("log_file_name", "line_no", announcement))
    forward_fills = {
        tag.name: forward_fill(tag.stated(col("announcement"))) for tag in ANNOUNCEMENTS
    }
    return order.scan(lines, **forward_fills).drop("announcement")


@per_log
def metadata_history(log: DataFrame, logs: GroupSpec) -> DataFrame:
    """Build an SCD Type 2 history with one row per log, tag and version.

    Consecutive announcements of the same value form one version, valid from ``from_line``
    (inclusive) to ``to_line`` (exclusive).
    """
    tag_groups = logs.within("tag")
    value = col("tag_value")
    forward = tag_groups.by_position("line_no")
    backward = tag_groups.by_position("line_no", backward=True)

    announcements = metadata_announcements(log).filter(value != "")
    with_next_line = backward.scan(
        announcements, next_line=previous_value(col("line_no"))
    )
    with_repeat_flag = forward.scan(
        with_next_line, repeats=previous_value(value).then(value.eqNullSafe)
    )
    versioned = forward.scan(
        with_repeat_flag, version_no=segment_opened_by(~col("repeats"))
    )
    return versioned.groupBy("log_file_name", "tag", "version_no", "tag_value").agg(
        F.min("line_no").alias("from_line"),
        max_by("next_line", "line_no").alias("to_line"),
        min_by("datetime", "line_no").alias("from_at"),
        count("*").alias("announcements"),
    )


def daily_log_metadata(log: DataFrame) -> DataFrame:
    """Return an end-of-day metadata snapshot for each log and date with at least one line."""
    announcement = when(is_announcement(), struct("datetime", "line_no", "operation"))
    # Collapse each day's non-announcement lines into one row before any sorting.
    deduplicated = (
        log.filter(col("datetime").isNotNull())
        .select(
            "log_file_name",
            to_date("datetime").alias("log_date"),
            announcement.alias("announcement"),
        )
        .distinct()
    )
    tag_values = {
        tag.name: tag.stated(col("announcement.operation")) for tag in ANNOUNCEMENTS
    }
    daily_values = deduplicated.groupBy("log_file_name", "log_date").agg(
        *(
            max_by(value, when(value.isNotNull(), col("announcement"))).alias(name)
            for name, value in tag_values.items()
        )
    )
    window = Window.partitionBy("log_file_name").orderBy("log_date")
    return daily_values.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in tag_values}
    )


def file_name_mismatches(log: DataFrame) -> DataFrame:
    """Find announced municipality, zone or section codes that differ from the log file name."""
    file_name_value = coalesce(
        *(when(col("tag") == tag, extract_file_name_tag(tag)) for tag in FILE_NAME_TAGS)
    )
    announced_value = col("tag_value")
    return (
        metadata_announcements(log)
        .withColumn("named_value", file_name_value)
        .filter((announced_value != "") & (announced_value != col("named_value")))
        .groupBy(
            "log_file_name",
            "tag",
            announced_value.alias("announced_value"),
            "named_value",
        )
        .agg(count("*").alias("announcements"), F.min("line_no").alias("first_line"))
    )
