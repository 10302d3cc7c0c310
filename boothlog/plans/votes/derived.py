"""Derive votes and vote statistics directly from the input tables, without writing any data."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.votes.extraction import extract_votes
from boothlog.plans.votes.statistics import vote_statistics
from boothlog.sources.tables import read_log


def derive_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs and extract their vote rows."""
    return extract_votes(read_log(spark, data_dir))


def derive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs and compute per-vote statistics."""
    return vote_statistics(derive_votes(spark, data_dir))
