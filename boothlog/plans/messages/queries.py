"""Entry points that run the message queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.messages import catalogue
from boothlog.sources.tables import read_log


def message_template_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per message template (the message with its numbers masked)."""
    return catalogue.message_template_counts(read_log(spark, data_dir))


def frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent log messages."""
    return catalogue.frequent_messages(read_log(spark, data_dir))
