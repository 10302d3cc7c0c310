"""Model features derived from each section's electorate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

_DEMOGRAPHIC_GROUPS = {
    "share_female": ("gender", "F"),
    "share_16_24": ("age_band", "16-24"),
    "share_45_59": ("age_band", "45-59"),
    "share_60_74": ("age_band", "60-74"),
    "share_75_up": ("age_band", "75+"),
    "share_no_school": ("schooling", "none"),
    "share_basic_school": ("schooling", "basic"),
    "share_higher_school": ("schooling", "higher"),
}

ELECTORATE_FEATURES = (*_DEMOGRAPHIC_GROUPS, "share_biometric", "has_electorate")


def build_electorate_features(electorate: DataFrame) -> DataFrame:
    """Compute voter shares by demographic group and biometric enrollment per ``section_id``.

    Callers should fill all features with 0 for sections missing from the result.
    """
    voters = col("voters")

    def share(numerator: Column, denominator: Column) -> Column:
        ratio = zeroifnull(try_divide(F.sum(numerator), F.sum(denominator)))
        return least(greatest(ratio, lit(0.0)), lit(1.0))

    biometric = col("voters_biometric")
    return electorate.groupBy("section_id").agg(
        *(
            share(when(col(column) == value, voters), voters).alias(name)
            for name, (column, value) in _DEMOGRAPHIC_GROUPS.items()
        ),
        share(biometric, when(biometric.isNotNull(), voters)).alias("share_biometric"),
        (F.sum(voters) > 0).cast("double").alias("has_electorate"),
    )
