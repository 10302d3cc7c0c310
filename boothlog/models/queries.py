"""Entry points that run the estimators and models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from boothlog.models import (
    anomalies,
    booth_time,
    effects,
    faulty_sensor,
    manual_release,
    queues,
    templates,
    turnout_profiles,
)
from boothlog.plans.votes.derived import derive_statistics
from boothlog.plans.votes.file_order import vote_timeline
from boothlog.sources.tables import read_log, read_table


def model_zone_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of terminal model and zone on identification time."""
    return effects.fit_model_zone_effects(derive_statistics(spark, data_dir))


def predict_manual_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of manual identification for each second-round vote."""
    return manual_release.predict_manual_release(
        derive_statistics(spark, data_dir),
        read_table(spark, data_dir, "polling_sections"),
        read_table(spark, data_dir, "electorate_profile"),
    )


def predict_section_booth_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's median booth time and the time predicted from its electorate."""
    return booth_time.predict_section_booth_time(
        derive_statistics(spark, data_dir),
        read_table(spark, data_dir, "polling_sections"),
        read_table(spark, data_dir, "electorate_profile"),
    )


def predict_faulty_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a faulty fingerprint sensor for each terminal."""
    return faulty_sensor.predict_faulty_sensor(
        read_log(spark, data_dir), read_table(spark, data_dir, "terminals")
    )


def cluster_turnout_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster voting days into three profiles by turnout over the course of the day."""
    return turnout_profiles.cluster_turnout_profiles(
        vote_timeline(read_log(spark, data_dir))
    )


def score_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logs by anomalies in the mix, order and timing of their messages."""
    return anomalies.score_log_anomalies(read_log(spark, data_dir))


def explain_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rarest lines from each of the 100 most anomalous logs."""
    return anomalies.explain_log_anomalies(read_log(spark, data_dir))


def discover_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn message templates and their variable fields from the logs."""
    return templates.discover_message_templates(read_log(spark, data_dir))


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its learned template and field values."""
    log = read_log(spark, data_dir)
    return templates.parse_messages(log, templates.learn_message_templates(log))


def estimate_queue_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate queue wait times for each section."""
    return queues.estimate_queue_wait(read_log(spark, data_dir))
