"""Prediction of a section's median booth time from its electorate demographics."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from boothlog.functions.clock import SECONDS_PER_MINUTE
from boothlog.models.electorate import ELECTORATE_FEATURES, build_electorate_features
from boothlog.models.linear import cross_val_predict, fit_mean
from boothlog.plans.durations.sections import section_medians
from boothlog.plans.turnout.register import (
    ROUNDS,
    SECTION_COLUMN_MAPPING,
    join_register,
)
from boothlog.sources.scratch import stage

# Fallback prediction when there are no other sections to train on.
DEFAULT_BOOTH_SECONDS = SECONDS_PER_MINUTE


def predict_section_booth_time(
    statistics: DataFrame, sections: DataFrame, electorate: DataFrame
) -> DataFrame:
    """Return each registered section's median booth time and its out-of-fold prediction.

    The model is log-linear: the round determines the length of the ballot, and the electorate
    features scale the time multiplicatively.
    """
    medians = section_medians(statistics).filter(col("NR_TURNO").isin(*ROUNDS))
    examples = stage(
        join_register(medians, sections)
        .join(build_electorate_features(electorate), "section_id", "left")
        .fillna(0.0, ELECTORATE_FEATURES)
        .withColumn("second_round", (col("NR_TURNO") == 2).cast("double")),
        "sections",
    )

    def fit(train_df: DataFrame) -> Column:
        features = [*ELECTORATE_FEATURES, "second_round"]
        default = math.log1p(DEFAULT_BOOTH_SECONDS)
        return fit_mean(train_df, features, log1p("median_voto"), default)

    seconds = expm1(
        cross_val_predict(examples, list(SECTION_COLUMN_MAPPING.values()), fit)
    )
    predicted = least(greatest(seconds, lit(0.0)), lit(sys.float_info.max))
    return examples.select(
        "section_id",
        "NR_TURNO",
        "votes",
        "median_voto",
        predicted.alias("predicted_voto"),
    )
