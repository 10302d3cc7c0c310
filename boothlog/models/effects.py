"""The effect of terminal model on identification time, controlling for zone.

The least-squares fit has one fixed effect per zone and one per model. Given the model effects, a
zone's effect is its mean residual, so only the model effects need solving for. Conjugate gradient
converges in at most as many iterations as there are models, each a join and two sums over the
(zone, model) cells. No matrix is built, and only a few aggregates are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, log1p

from boothlog.operators.joins import null_safe_join
from boothlog.sources.scratch import stage

_ZONE_KEYS = ["SG_UF", "NR_ZONA"]
_MODEL_KEYS = ["DS_MODELO_URNA"]

# The fit has converged when no model's absolute mean residual exceeds this.
TOLERANCE = 1e-11


def fit_model_zone_effects(statistics: DataFrame) -> DataFrame:
    """Fit ``log(1 + identification seconds) = zone_effect + model_effect`` to successful votes.

    Returns one row per observed (zone, model) pair. Model effects average 0 over all votes.
    """
    valid_votes = statistics.filter(
        col("IND_SUCESSO_BIOMETRIA")
        & isnotnull("TEMPO_BIOMETRIA")
        & (col("NR_ZONA") != "")
        & (col("DS_MODELO_URNA") != "")
    )
    cells = stage(
        valid_votes.groupBy(*_ZONE_KEYS, *_MODEL_KEYS).agg(
            count("*").alias("votes"),
            avg(log1p("TEMPO_BIOMETRIA")).alias("mean_response"),
        ),
        "cells",
    )
    with_model_effects = null_safe_join(cells, _solve_model_effects(cells), _MODEL_KEYS)
    residual = col("mean_response") - col("model_effect")
    return _with_zone_mean(with_model_effects, residual, "zone_effect").select(
        *cells.columns,
        (col("zone_effect") + col("model_effect")).alias("fitted_response"),
        "zone_effect",
        "model_effect",
    )


def _solve_model_effects(cells: DataFrame) -> DataFrame:
    """Solve for the model effects by preconditioned conjugate gradient.

    Uses the single-reduction variant of Chronopoulos and Gear (1989). The ``guess`` column is the
    preconditioned residual, i.e. a model's mean residual. ``guess_image`` and ``direction_image``
    are the matrix-vector products: the decrease in each model's summed residual from shifting the
    effects by ``guess`` or ``direction``.
    """
    residual = col("residual")
    mean_residual = col("guess")
    state = _sum_residuals_by_model(
        cells, col("mean_response"), "residual"
    ).withColumns(
        dict.fromkeys(("model_effect", "direction", "direction_image"), lit(0.0))
    )
    state = stage(state, "effects")
    prev_sq_norm, step_size = float("inf"), 1.0
    while True:
        state = state.withColumn("guess", residual / col("model_votes"))
        cell_residuals = null_safe_join(
            cells, state.select(*_MODEL_KEYS, "guess"), _MODEL_KEYS
        )
        matvec = _sum_residuals_by_model(
            cell_residuals, mean_residual, "guess_image"
        ).drop("model_votes")
        state = stage(state.drop("guess_image").join(matvec, _MODEL_KEYS), "effects")
        max_residual, sq_norm, curvature = state.agg(
            F.max(F.abs(mean_residual)),
            F.sum(mean_residual * residual),
            F.sum(mean_residual * col("guess_image")),
        ).first()
        if max_residual is None or max_residual <= TOLERANCE:
            return state.select(*_MODEL_KEYS, "model_effect")

        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        step_size = sq_norm / (curvature - beta * sq_norm / step_size)
        direction = mean_residual + beta * col("direction")
        direction_matvec = col("guess_image") + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "model_effect": col("model_effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )


def _with_zone_mean(cells: DataFrame, value: Column, name: str) -> DataFrame:
    means = cells.groupBy(*_ZONE_KEYS).agg(
        (F.sum(value * col("votes")) / F.sum("votes")).alias(name)
    )
    return null_safe_join(cells, means, _ZONE_KEYS)


def _sum_residuals_by_model(cells: DataFrame, value: Column, name: str) -> DataFrame:
    """Sum the vote-weighted deviations of ``value`` from its zone mean for each model."""
    weighted_residual = col("votes") * (value - col("zone_mean"))
    return (
        _with_zone_mean(cells, value, "zone_mean")
        .groupBy(*_MODEL_KEYS)
        .agg(F.sum(weighted_residual).alias(name), F.sum("votes").alias("model_votes"))
    )
