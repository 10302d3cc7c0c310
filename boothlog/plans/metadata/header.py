"""Extract each log's header metadata from its first announcements on or after election day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, regexp_extract, when

from boothlog.functions.clock import timestamp_literal
from boothlog.functions.text import contains_any_keyword
from boothlog.vocabulary import HEADER_FIELDS, SETUP_APPLICATION

# Announcements up to this timestamp come from terminal provisioning and testing.
ELECTION_START = "2022-10-02 00:00:00"


def is_header_candidate() -> Column:
    """Return whether the line is eligible to supply a header value."""
    return (
        (col("operation_label_2") == SETUP_APPLICATION)
        & (col("datetime") > timestamp_literal(ELECTION_START))
        & contains_any_keyword(col("operation"), HEADER_FIELDS)
    )


def header_aggregates() -> dict[str, Column]:
    """Build aggregates that extract each field from the first candidate line with its keyword.

    The result is null if that line has no value.
    """
    message = when(is_header_candidate(), col("operation"))
    aggregates = {}
    for field in HEADER_FIELDS:
        value = when(
            message.rlike(field.pattern), regexp_extract(message, field.pattern, 1)
        )
        line_no = when(message.contains(field.keyword), col("line_no"))
        aggregates[field.name] = min_by(value, line_no)
    return aggregates


def log_header_metadata(log: DataFrame) -> DataFrame:
    """Return one header row per log, with nulls for fields that were never announced."""
    aggregates = [
        aggregate.alias(name) for name, aggregate in header_aggregates().items()
    ]
    headers = (
        log.filter(is_header_candidate()).groupBy("log_file_name").agg(*aggregates)
    )
    return log.select("log_file_name").distinct().join(headers, "log_file_name", "left")
