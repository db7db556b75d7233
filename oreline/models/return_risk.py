"""Predict the probability that an order is returned, using historical orders.

A logistic regression is fitted on category, payment method and discount. Each product then gets a log-odds
correction, shrunk towards zero when it has few orders. Corrections are stored in a lookup table, so the model
scales to any number of products.

Category is by far the most reliable predictor, so the other features only refine it: scores are rescaled into a
band around their category's return rate, which preserves the ranking of categories by rate.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oreline.operators.joins import prepare_lookup, with_join_hint
from oreline.operators.ranking import add_global_rank
from oreline.sales.layers import filter_not_null
from oreline.sales.rules import COMPLETED, DISCOUNT_RANGE, RETURNED, has_status
from oreline.scratch import materialize

FEATURES = ["category", "payment_method", "discount_level"]
NUM_HASH_FEATURES = 1024

# Orders with the same product and features are not independent: they are often duplicates or from the same buyer.
# Assuming this intra-group correlation caps each group's weight, so no single group can dominate the fit.
ALIKE_CORRELATION = 0.01

# Precisions of the normal priors on feature coefficients and product corrections, on the log-odds scale.
FEATURE_PRIOR = 2.0
PRODUCT_PRIOR = 15.0


def score_return_risk(silver: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed and returned orders before ``cutoff``, and score those on or after it."""
    min_discount, max_discount = map(F.lit, DISCOUNT_RANGE)
    orders = silver.filter(has_status(COMPLETED, RETURNED)).withColumns(
        {
            "was_returned": has_status(RETURNED),
            "discount_level": F.least(
                F.greatest("discount_pct", min_discount), max_discount
            ).cast("double")
            / 10,
        }
    )
    score = train(orders.filter(F.col("order_date") < cutoff))
    return score(orders.filter(F.col("order_date") >= cutoff)).select(
        "order_id", "order_date", "category", "was_returned", "return_probability"
    )


def train(orders: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit on return rates grouped by product and features, and return a transform that adds ``return_probability``."""
    label, weight = F.col("label"), F.col("weight")
    groups = materialize(
        orders.groupBy("product_name", *FEATURES).agg(
            F.avg(F.col("was_returned").cast("int")).alias("label"),
            F.count("*").alias("orders"),
            F.count_if("was_returned").alias("returns"),
            (F.count("*") / (1 + ALIKE_CORRELATION * (F.count("*") - 1))).alias(
                "weight"
            ),
        )
    )
    class_totals = groups.agg(
        F.sum(weight * label), F.sum(weight * (1 - label))
    ).collect()[0]
    positives, negatives = (total or 0 for total in class_totals)
    if not positives or not negatives:
        return lambda df: df.withColumn(
            "return_probability", F.lit((positives + 1) / (positives + negatives + 2))
        )

    # Scale the penalty by the information in the data, which is roughly the total weight of the minority class.
    model = _fit_logistic_regression(
        groups, penalty=FEATURE_PRIOR / min(positives, negatives)
    )
    prob = _sigmoid(F.col("log_odds"))
    newton_step = F.sum(weight * (label - prob)) / (
        F.sum(weight * prob * (1 - prob)) + PRODUCT_PRIOR
    )
    by_product = model.transform(filter_not_null(groups, "product_name")).groupBy(
        "product_name"
    )
    corrections = prepare_lookup(by_product.agg(newton_step.alias("correction")))
    bands, default_band = _compute_category_bands(groups)

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(
            df.join(corrections, "product_name", "left").join(bands, "category", "left")
        )
        pred = F.round(
            _sigmoid(F.col("log_odds") + F.coalesce("correction", F.lit(0.0))), 6
        )
        low, rate, high = (
            F.coalesce(name, F.lit(default_band[name]))
            for name in ("low", "rate", "high")
        )
        scale = (
            F.when(pred > rate, (high - rate) / (1 - rate))
            .when(pred < rate, (rate - low) / rate)
            .otherwise(0)
        )
        return scored.withColumn("return_probability", rate + (pred - rate) * scale)

    return score


def _compute_category_bands(groups: DataFrame) -> tuple[DataFrame, Row]:
    """Compute each category's return ``rate`` and a ``low`` to ``high`` band extending halfway to adjacent rates.

    The null category aggregates all orders. Its band is also returned separately, as the fallback for null and
    unseen categories.
    """
    exploded = groups.withColumn(
        "category", F.explode(F.array_distinct(F.array("category", F.lit(None))))
    )
    rates = materialize(
        exploded.groupBy("category").agg(
            (F.sum("returns") / F.sum("orders")).alias("rate")
        )
    )
    ranked = add_global_rank(
        rates.select("rate").distinct(), [F.col("rate")]
    ).withColumn("step", F.explode(F.lit([-1, 0, 1])))
    prev_rate, current_rate, next_rate = (
        F.max(F.when(F.col("step") == step, F.col("rate"))) for step in (1, 0, -1)
    )
    bounds = ranked.groupBy(F.col("rank_no") + F.col("step")).agg(
        F.coalesce((prev_rate + current_rate) / 2, F.lit(0.0)).alias("low"),
        current_rate.alias("rate"),
        F.coalesce((current_rate + next_rate) / 2, F.lit(1.0)).alias("high"),
    )
    bands = materialize(
        rates.join(bounds, "rate").select("category", "low", "rate", "high")
    )
    return with_join_hint(bands), bands.filter(F.isnull("category")).first()


def _fit_logistic_regression(groups: DataFrame, penalty: float) -> PipelineModel:
    """Fit a ridge logistic regression that adds ``log_odds``. Feature hashing bounds its size at any cardinality."""
    weight = F.sum("weight")
    rate = F.sum(F.col("weight") * F.col("label")) / weight
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="hashed", numFeatures=NUM_HASH_FEATURES
        ),
        VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=penalty,
            tol=1e-3,
            linkPredictionCol="log_odds",
        ),
    ]
    rates = materialize(
        groups.groupBy(FEATURES).agg(rate.alias("label"), weight.alias("weight"))
    )
    return Pipeline(stages=stages).fit(rates)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
