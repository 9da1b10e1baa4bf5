"""Account segmentation by size and deal activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_open, total
from dealhouse.storage.scratch import materialize_with_metrics

FEATURE_COLUMNS = ("annual_revenue", "number_of_employees", "deal_count", "open_amount")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_account_features(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each account's ``FEATURE_COLUMNS``, replacing null and negative values with 0."""
    activity = deals.groupBy("account_id").agg(
        F.expr("count(*) AS deal_count"),
        total("amount", is_open()).alias("open_amount"),
    )
    return (
        accounts.filter("account_id IS NOT NULL")
        .join(activity, "account_id", "left")
        .selectExpr(
            "account_id",
            *(f"greatest({name}, 0) AS {name}" for name in FEATURE_COLUMNS),
        )
    )


def segment_accounts(features: DataFrame, num_segments: int = 8) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on log-transformed, standardized features."""
    df, stats = materialize_with_metrics(
        features,
        **{f"mean_{name}": F.avg(F.log1p(name)) for name in FEATURE_COLUMNS},
        **{f"spread_{name}": F.stddev_pop(F.log1p(name)) for name in FEATURE_COLUMNS},
    )
    scaled_columns = [
        (F.log1p(name) - stats[f"mean_{name}"]) / stddev
        for name in FEATURE_COLUMNS
        if (stddev := stats[f"spread_{name}"] or 0) > _MIN_STDDEV
    ]
    if not scaled_columns:
        return df.withColumn("segment", F.lit(0))
    vectors = df.withColumn("features", array_to_vector(F.array(*scaled_columns)))
    estimator = KMeans(
        k=num_segments, seed=0, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return estimator.fit(vectors).transform(vectors).drop("features")
