"""Prediction of faulty fingerprint sensors, trained on inspected terminals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p, sqrt, zeroifnull

from boothlog import vocabulary
from boothlog.functions.bitsets import count_distinct_positions, word_index
from boothlog.models.linear import cross_val_predict, fit_probability, log_odds
from boothlog.operators.joins import null_safe_join
from boothlog.plans.logs import is_step_message
from boothlog.sources.scratch import stage


def predict_faulty_sensor(log: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the out-of-fold sensor fault ``risk`` for each terminal that has a log."""
    counts = stage(
        _count_sensor_events(log).join(terminals, "serial_no"), "sensor-counts"
    )

    refused = col("refused")
    manual = col("manual")
    faults = col("faults")
    readings = col("accepted") + refused
    # Older models reject more fingerprints even with a working sensor, so add per-model baselines.
    model_baselines = counts.groupBy("model_name").agg(
        log_odds(F.sum(refused), F.sum(readings)).alias("peer_odds"),
        avg("made_year").alias("peer_year"),
    )
    features = {
        "refusal_odds": log_odds(refused, readings),
        "peer_refusal_odds": col("peer_odds"),
        "manual_odds": log_odds(manual, manual + col("accepted")),
        "fault_rate": sqrt(faults / (faults + readings + 1)),
        "has_faults": (faults > 0).cast("double"),
        "evidence": log1p(readings),
        "extra_age": zeroifnull(col("peer_year") - col("made_year")),
    }
    features_df = null_safe_join(counts, model_baselines, ["model_name"]).withColumns(
        features
    )
    examples = stage(features_df, "sensor-features")

    def fit(train_df: DataFrame) -> Column:
        return fit_probability(train_df, list(features), col("sensor_faulty"))

    risk = cross_val_predict(examples, ["serial_no"], fit)
    return examples.select(
        "serial_no", "line_count", "sensor_faulty", risk.alias("risk")
    )


def _count_sensor_events(log: DataFrame) -> DataFrame:
    """Count distinct log lines per serial number, in total and by sensor event type."""
    line_no = col("line_no")
    message = col("operation")
    conditions = {
        "line_count": None,
        "accepted": message.startswith(vocabulary.READING_ACCEPTED_PREFIX),
        "refused": message.startswith(vocabulary.READING_REFUSED_PREFIX),
        "faults": message.startswith(vocabulary.SENSOR_FAULT_PREFIX),
        "manual": is_step_message("MANUAL"),
    }
    return (
        log.groupBy(
            col("some_id").alias("serial_no"), "log_file_name", word_index(line_no)
        )
        .agg(
            *(
                count_distinct_positions(line_no, condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("serial_no")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
