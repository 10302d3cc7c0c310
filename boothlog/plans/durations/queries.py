"""Entry points that run the duration queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.durations import distribution, sections
from boothlog.plans.votes.derived import derive_statistics
from boothlog.plans.votes.statistics import VOTE_KEY
from boothlog.sources.scratch import stage


def section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise finished votes, biometric outcomes and mean phase times per section and round."""
    return sections.section_summary(derive_statistics(spark, data_dir))


def duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up booth and identification times at every level from zone to round."""
    return sections.duration_rollup(derive_statistics(spark, data_dir))


def slowest_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sections with the longest median booth time per state and round."""
    return sections.slowest_sections(derive_statistics(spark, data_dir))


def round_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's turnout and booth time between the first and second rounds."""
    return sections.round_comparison(derive_statistics(spark, data_dir))


def biometric_success_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fingerprint identification success metrics per terminal model."""
    return sections.biometric_success_by_model(derive_statistics(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of each phase duration per round and state."""
    return distribution.duration_percentiles(derive_statistics(spark, data_dir))


def approx_booth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate booth time percentiles per state and per round."""
    return distribution.approx_booth_quantiles(derive_statistics(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of booth times per round, using ten-second bins."""
    return distribution.duration_histogram(derive_statistics(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes whose booth time is an outlier within their zone."""
    booth_times = derive_statistics(spark, data_dir).select(*VOTE_KEY, "TEMPO_VOTO")
    return distribution.duration_outliers(stage(booth_times, "booth-times"))


def clipped_booth_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean booth time per round and state."""
    return distribution.clipped_booth_time(derive_statistics(spark, data_dir))
