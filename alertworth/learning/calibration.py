"""Calibration of model scores against observed fraud rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.sources.scratch import checkpoint


def calibrate(scored: DataFrame) -> DataFrame:
    """Return the payment count, fraud count and isotonic regression fit to `is_fraud` for each distinct `score`.

    Weighting each score by its payment count is equivalent to fitting on individual payments.
    """
    counts = checkpoint(
        scored.groupBy("score").agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("fraud_payments"),
        )
    ).dropna()
    rates = counts.withColumn("rate", F.col("fraud_payments") / F.col("payments"))
    estimator = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="payments",
        predictionCol="calibrated_rate",
    )
    return estimator.fit(rates).transform(counts)
