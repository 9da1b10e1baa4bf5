"""Per-deal predictions from features known at deal creation.

Stage, probability and dates are excluded on purpose: on a closed deal they leak the label.
Both models are regularized linear models, fitted in a few passes that each aggregate the data to a
small matrix. Deals created on a day of the month divisible by 5 are held out as the ``test`` split.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_closed, is_open, is_won
from dealhouse.functions.instants import utc_day
from dealhouse.models.marts import with_account_columns
from dealhouse.storage.scratch import materialize_with_metrics

_NUMERIC_FEATURES = ("amount", "number_of_employees", "annual_revenue")
_CATEGORICAL_FEATURES = ("opportunity_type", "lead_source", "industry", "account_type")
# Regularization shrinks coefficients towards 0, like a prior of this many deals with no effect.
_PRIOR_DEALS = 20
# Each categorical value is hashed to two of these features, so full collisions are rare.
_NUM_HASHED_FEATURES = 256


def _assign_split() -> Column:
    is_held_out = F.dayofmonth(utc_day("created_at")) % 5 == 0
    return (
        F.when(is_open(), "score")
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("split")
    )


def build_deal_features(
    deals: DataFrame, accounts: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join account features to the current deals, keeping all staging columns."""
    account_columns = [
        "industry",
        "account_type",
        "number_of_employees",
        "annual_revenue",
    ]
    valid_deals = deals.filter("opportunity_id IS NOT NULL")
    return with_account_columns(
        valid_deals, "opportunity_id", accounts, account_columns, skewed_like
    )


def _fit_and_score(
    deals: DataFrame, actual: Column, label: Column, family: str
) -> DataFrame:
    """Fit a model for ``label`` on the training split and add a ``prediction`` to every deal."""
    is_training = F.col("split") == "train"
    df, stats = materialize_with_metrics(
        deals.select(
            "opportunity_id",
            _assign_split(),
            actual,
            label.alias("label"),
            *(
                F.expr(f"CASE WHEN {name} > 0 THEN ln({name}) END AS {name}")
                for name in _NUMERIC_FEATURES
            ),
            *(
                F.expr(f"coalesce(lower(trim({name})), '') AS {name}")
                for name in _CATEGORICAL_FEATURES
            ),
        ),
        count=F.count_if(is_training),
        lowest=F.min(F.when(is_training, F.col("label"))),
        highest=F.max(F.when(is_training, F.col("label"))),
        **{name: F.avg(F.when(is_training, F.col(name))) for name in _NUMERIC_FEATURES},
    )
    if stats["lowest"] == stats["highest"]:
        return df.withColumn("prediction", F.lit(stats["lowest"]).cast("double"))

    # Center numeric features, impute nulls with the mean and add missing-value indicators.
    numeric_exprs = [
        f"coalesce({name} - {stats[name] or 0}D, 0D)" for name in _NUMERIC_FEATURES
    ]
    numeric_exprs += [f"double({name} IS NULL)" for name in _NUMERIC_FEATURES]
    term_exprs = [
        f"'{name} {salt} ' || {name}"
        for name in _CATEGORICAL_FEATURES
        for salt in (1, 2)
    ]
    df = df.select(
        "*",
        array_to_vector(F.array(*map(F.expr, numeric_exprs))).alias("sizes"),
        F.array(*map(F.expr, term_exprs)).alias("terms"),
    )
    for transformer in (
        HashingTF(
            numFeatures=_NUM_HASHED_FEATURES, inputCol="terms", outputCol="hashed"
        ),
        VectorAssembler(inputCols=["sizes", "hashed"], outputCol="features"),
    ):
        df = transformer.transform(df)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_DEALS / stats["count"], tol=1e-3
    )
    return estimator.fit(df.filter(is_training)).transform(df)


def win_probabilities(described: DataFrame) -> DataFrame:
    """Return each deal's ``split``, ``won`` flag and predicted ``win_probability``."""
    won = F.when(is_closed(), is_won())
    scored = _fit_and_score(described, won.alias("won"), won.cast("double"), "binomial")
    return scored.selectExpr(
        "opportunity_id",
        "split",
        "won",
        "coalesce(prediction, 0.5D) AS win_probability",
    )


def days_to_win(described: DataFrame, default_days: float = 60.0) -> DataFrame:
    """Return ``actual_days`` and ``predicted_days`` from creation to win, for won and open deals.

    Durations are modeled on a log scale, so the prediction is a typical duration, not a mean skewed
    by a few very long sales cycles. Falls back to ``default_days`` when there is no training data.
    """
    days = F.when(is_won(), F.datediff("close_date", utc_day("created_at")))
    eligible_deals = described.filter(is_open() | (days >= 0))
    scored = _fit_and_score(
        eligible_deals, days.alias("actual_days"), F.log1p(days), "gaussian"
    )
    log_days = F.greatest(
        F.coalesce("prediction", F.lit(math.log1p(default_days))), F.lit(0.0)
    )
    return scored.select(
        "opportunity_id",
        "split",
        "actual_days",
        F.expm1(log_days).alias("predicted_days"),
    )
