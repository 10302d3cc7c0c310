"""Entry points that run the turnout queries against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.plans.durations.sections import section_summary
from boothlog.plans.turnout import national_clock, official, register
from boothlog.plans.votes.derived import derive_statistics, derive_votes
from boothlog.sources.tables import read_table


def reconcile_official_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and official vote counts for each section."""
    return official.reconcile_official_counts(
        section_summary(derive_statistics(spark, data_dir)),
        official.current_official_counts(
            read_table(spark, data_dir, "official_counts")
        ),
        read_table(spark, data_dir, "polling_sections"),
    )


def capture_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of official votes missing from the logs, per state and round."""
    return official.capture_rate_by_state(reconcile_official_counts(spark, data_dir))


def sections_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered sections and rounds whose logs still need to be requested."""
    return register.sections_without_logs(
        derive_votes(spark, data_dir), read_table(spark, data_dir, "polling_sections")
    )


def turnout_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of logged votes to registered voters, per municipality and round."""
    return register.turnout_by_municipality(
        section_summary(derive_statistics(spark, data_dir)),
        read_table(spark, data_dir, "polling_sections"),
        read_table(spark, data_dir, "municipalities"),
    )


def duration_by_electorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booth time and manual identification rate by electorate age and schooling."""
    return register.duration_by_electorate(
        section_summary(derive_statistics(spark, data_dir)),
        read_table(spark, data_dir, "polling_sections"),
        read_table(spark, data_dir, "electorate_profile"),
    )


def polling_place_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concurrent booth usage for each polling place."""
    return register.polling_place_concurrency(
        derive_statistics(spark, data_dir),
        read_table(spark, data_dir, "polling_sections"),
    )


def national_turnout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative vote counts over the day for each region."""
    return national_clock.national_turnout_curve(
        derive_statistics(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
    )


def votes_outside_polling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sections with votes before opening or after closing time."""
    return national_clock.votes_outside_polling_hours(
        derive_statistics(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
    )
