"""Checks and previews of stored datasets that print a summary and return the full result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boothlog.plans.quality import checks, profiles
from boothlog.plans.votes.statistics import SECTION_KEY
from boothlog.sources.datasets import STATISTICS, TYPED_LOG, VOTES, write_table
from boothlog.sources.delivery import read_lines
from boothlog.sources.parsing import parse_raw_log
from boothlog.sources.scratch import stage


def scan_delivery(spark: SparkSession, delivery: str) -> DataFrame:
    """Print a delivery's line count and return its lines with all fields as strings."""
    raw_df = parse_raw_log(read_lines(spark, delivery))
    print(f"{raw_df.count()} log lines")
    return raw_df


def preview_typed_log(
    spark: SparkSession,
    typed_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    max_rows: int = 100,
) -> DataFrame:
    """Sample rows from all partitions with probability ``fraction`` and show up to ``max_rows``."""
    sample = TYPED_LOG.read(spark, typed_dir).sample(fraction=fraction, seed=seed)
    sample.show(max_rows, truncate=False)
    return sample


def count_completed_votes(spark: SparkSession, votes_dir: str) -> DataFrame:
    """Count completed votes per state and round for reconciliation with the official totals."""
    return profiles.completed_votes_by_state(VOTES.read(spark, votes_dir))


def show_unattributed_rows(votes: DataFrame, max_rows: int = 500) -> DataFrame:
    """Show the first ``max_rows`` vote rows that could not be attributed to a round."""
    unattributed_df = stage(checks.unattributed_rows(votes), "unattributed")
    unattributed_df.orderBy("log_file_name", "datetime").show(max_rows, truncate=False)
    return unattributed_df


def report_votes_per_section_check(statistics: DataFrame) -> DataFrame:
    """Print OK, or FAIL if any section exceeds the vote limit."""
    results = stage(checks.check_votes_per_section(statistics), "check")
    failed_count = results.filter("NOT passed").count()
    print(
        "votes per section:",
        f"FAIL in {failed_count} sections" if failed_count else "OK",
    )
    return results


def report_time_bound_check(statistics: DataFrame, max_rows: int = 10) -> DataFrame:
    """Print OK, or ERROR and the sections whose total vote time most exceeds their elapsed time."""
    results = stage(checks.check_time_bound(statistics), "check")
    failed_count = results.filter("NOT passed").count()
    print("time bound:", f"ERROR in {failed_count} sections" if failed_count else "OK")
    if failed_count:
        time_margin = col("MAX_TIME_POSSIBLE") - col("TEMPO_TOTAL")
        results.filter("NOT passed").orderBy(time_margin, *SECTION_KEY).show(
            max_rows, truncate=False
        )
    return results


def write_quality_report(
    spark: SparkSession, votes_dir: str, statistics_dir: str, report_dir: str
) -> DataFrame:
    """Run all quality checks on the stored votes and statistics and write one result per check."""
    votes = VOTES.read(spark, votes_dir)
    statistics = STATISTICS.read(spark, statistics_dir)
    return write_table(checks.quality_report(votes, statistics), report_dir)
