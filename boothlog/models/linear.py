"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    get,
    isnotnull,
    lit,
    log,
    pmod,
    xxhash64,
)

from boothlog.models.fitting import fit_in_parallel


def fit_probability(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | None = None,
    penalty: float = 0.01,
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability.

    Rows with a null label are excluded. Unless both classes are present there is no finite fit,
    so the smoothed positive rate is returned instead.
    """
    weight = lit(1.0) if weight is None else weight.cast("double")
    train_df = examples.select(
        *features, label.cast("double").alias("label"), weight.alias("w")
    )
    train_df = train_df.filter(isnotnull("label"))
    total, positive = (
        train_df.agg(F.sum("w"), F.sum(col("w") * col("label"))).fillna(0).first()
    )
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))
    estimator = LogisticRegression(weightCol="w", regParam=penalty, tol=1e-5)
    return 1 / (1 + exp(-_fit_linear_predictor(estimator, train_df, features)))


def fit_mean(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    default: float,
    penalty: float = 0.001,
) -> Column:
    """Fit a ridge regression and return its prediction, or ``default`` if the input is empty."""
    train_df = examples.select(*features, target.alias("label"))
    if train_df.isEmpty():
        return lit(default)
    return _fit_linear_predictor(
        LinearRegression(regParam=penalty, solver="normal"), train_df, features
    )


def cross_val_predict(
    examples: DataFrame,
    group_cols: Sequence[str],
    fit: Callable[[DataFrame], Column],
    num_folds: int = 5,
) -> Column:
    """Return out-of-fold predictions, keeping all rows of a group in the same fold."""
    fold = pmod(xxhash64(*group_cols), lit(num_folds))
    train_dfs = [examples.filter(fold != fold_index) for fold_index in range(num_folds)]
    predictions = fit_in_parallel(examples.sparkSession, fit, train_dfs)
    return get(array(*predictions), fold.cast("int"))


def log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of a rate, with add-one smoothing to keep the result finite."""
    return log((successes + 1) / (trials - successes + 1))


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> Column:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    terms = (
        float(weight) * col(name) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
