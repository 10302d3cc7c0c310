"""Prediction of second-round fingerprint identification failures from first-round data.

A logistic regression estimates the failure rate from a terminal's model and its section's
electorate. Because most failures come from individual faulty readers, that rate serves only as the
prior of a beta-binomial estimate, which is updated with the terminal's own first-round outcomes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from boothlog.models.electorate import ELECTORATE_FEATURES, build_electorate_features
from boothlog.models.linear import fit_probability, log_odds
from boothlog.operators.joins import null_safe_join
from boothlog.plans.turnout.register import SECTION_COLUMN_MAPPING, join_register
from boothlog.sources.scratch import stage

# The statistics have no serial number, so section and model form a terminal's composite key.
_TERMINAL_KEYS = ("SG_UF", "NR_ZONA", "NR_SECAO", "DS_MODELO_URNA")

# Pseudo-count of votes used to shrink each model's failure rate toward the fleet-wide rate.
_MODEL_PRIOR_VOTES = 200


def predict_manual_release(
    statistics: DataFrame, sections: DataFrame, electorate: DataFrame
) -> DataFrame:
    """Return the outcome and predicted ``risk`` of second-round votes with a biometric attempt."""
    success = col("IND_SUCESSO_BIOMETRIA")
    biometric_votes = statistics.filter(
        col("NR_TURNO").isin(1, 2) & success.isNotNull()
    ).select(
        "NR_TURNO", *_TERMINAL_KEYS, "NR_SEQ_VOTO", (~success).alias("manual_release")
    )
    votes = stage(biometric_votes, "outcomes")
    terminals = stage(
        _build_terminal_features(votes, sections, electorate), "terminals"
    )
    trials = col("trials")
    failures = col("failures")

    outcome_counts = create_map(lit(True), failures, lit(False), trials - failures)
    train_df = terminals.select("*", explode(outcome_counts).alias("failed", "votes"))
    train_df = train_df.filter("votes > 0")
    features = [*ELECTORATE_FEATURES, "model_log_odds"]
    prior = fit_probability(
        train_df, features, col("failed"), col("votes"), penalty=0.001
    )
    terminals = terminals.withColumn("prior", prior)

    strength = _estimate_prior_strength(terminals)
    risk = (failures + strength * col("prior")) / (trials + strength)
    risks = terminals.select(*_TERMINAL_KEYS, risk.alias("risk"))
    scored = null_safe_join(votes.filter("NR_TURNO = 2"), risks, _TERMINAL_KEYS)
    return scored.drop("NR_TURNO", "DS_MODELO_URNA")


def _build_terminal_features(
    votes: DataFrame, sections: DataFrame, electorate: DataFrame
) -> DataFrame:
    """Build features and first-round trial and failure counts for terminals from either round."""
    is_first_round = col("NR_TURNO") == 1
    count_exprs = (
        count_if(is_first_round).alias("trials"),
        count_if(is_first_round & col("manual_release")).alias("failures"),
    )
    fleet_totals = votes.agg(*count_exprs).first()
    prior_failures = (
        _MODEL_PRIOR_VOTES * fleet_totals.failures / max(fleet_totals.trials, 1)
    )
    model_odds = log_odds(
        col("failures") + prior_failures, col("trials") + _MODEL_PRIOR_VOTES
    )
    models = (
        votes.groupBy("DS_MODELO_URNA")
        .agg(*count_exprs)
        .select("DS_MODELO_URNA", model_odds.alias("model_log_odds"))
    )
    profiles = (
        sections.join(build_electorate_features(electorate), "section_id")
        .groupBy(*SECTION_COLUMN_MAPPING)
        .agg(*(avg(name).alias(name) for name in ELECTORATE_FEATURES))
    )
    terminals = null_safe_join(
        votes.groupBy(*_TERMINAL_KEYS).agg(*count_exprs), models, ["DS_MODELO_URNA"]
    )
    return join_register(terminals, profiles, "left").fillna(0.0, ELECTORATE_FEATURES)


def _estimate_prior_strength(terminals: DataFrame) -> float:
    """Estimate the prior strength, in votes, from the overdispersion across terminals."""
    trials, prior = col("trials"), col("prior")
    binomial_var = trials * prior * (1 - prior)
    excess_var = (col("failures") - trials * prior) ** 2 - binomial_var
    correlation = zeroifnull(
        try_divide(F.sum(excess_var), F.sum(binomial_var * (trials - 1)))
    )
    return 1 / min(max(terminals.agg(correlation).first()[0], 0.001), 0.5) - 1
