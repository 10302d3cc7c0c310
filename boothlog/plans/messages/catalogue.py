"""Log message templates and frequency counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, isnotnull

from boothlog.functions.bitsets import count_distinct_positions, word_index
from boothlog.functions.text import mask_numbers
from boothlog.operators.frequent import find_frequent_values


def message_template_counts(log: DataFrame) -> DataFrame:
    """Compute line count, log count and time range per application, level and message template.

    A template is a message with its numbers masked.
    """
    group_keys = ["operation_label_2", "operation_label", "message_template"]
    line_no = col("line_no")
    partial_counts = (
        log.filter(isnotnull("operation"))
        .withColumn("message_template", mask_numbers("operation"))
        .groupBy(*group_keys, "log_file_name", word_index(line_no))
        .agg(
            count_distinct_positions(line_no).alias("line_count"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
    )
    return partial_counts.groupBy(*group_keys).agg(
        F.sum("line_count").alias("line_count"),
        countDistinct("log_file_name").alias("log_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def frequent_messages(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate row counts for messages making up at least ``min_share`` of non-null messages."""
    return find_frequent_values(log, "operation", min_share).withColumnRenamed(
        "count", "estimated_rows"
    )
