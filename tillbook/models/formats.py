"""Shop format classification using Gaussian naive Bayes on log-transformed size features.

The model stores a count, sum and sum of squares per format and feature. Subtracting a shop's own values from
these statistics gives a leave-one-out model without refitting, so every prediction is out-of-sample. Missing
features are omitted from the likelihood.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.registry import filter_unique_shops
from tillbook.plans.joins import distinct_values

# Prior variance of each format's log features, and the prior's weight as a pseudo-count of shops.
_PRIOR_VARIANCE = 0.1
_PRIOR_SHOPS = 2
# Floor on each feature's log density, so that a single outlier cannot dominate the other features.
_MIN_LOG_DENSITY = -12.0


def _build_features() -> dict[str, Column]:
    sales_area = F.log("sales_area")
    total_area = F.log("total_area")
    return {
        # The two areas are sometimes swapped in the input. An area of 0 has no logarithm and is treated as missing.
        "sales_area": F.when(sales_area.isNotNull(), F.least(sales_area, total_area)),
        "total_area": F.when(
            total_area.isNotNull(), F.greatest(sales_area, total_area)
        ),
        **{name: F.log1p(name) for name in ("tills", "employees", "apprentices")},
    }


def _log_density(feature: str, is_own_format: Column) -> Column:
    value = F.col(feature)
    moments = F.col("candidate")[feature]
    count, total, sum_squares = (
        F.zeroifnull(moments[power]) - F.when(is_own_format, value**power).otherwise(0)
        for power in range(3)
    )
    mean = F.try_divide(total, count)
    variance = (sum_squares - mean * total + _PRIOR_VARIANCE * _PRIOR_SHOPS) / (
        count + _PRIOR_SHOPS
    )
    log_density = F.greatest(
        -((value - mean) ** 2 / variance + F.log(variance)) / 2, F.lit(_MIN_LOG_DENSITY)
    )
    return F.when(value.isNotNull(), log_density).otherwise(0)


def predict_formats(shops: DataFrame) -> DataFrame:
    """Return each uniquely listed shop's `predicted_format`, which is null only if no other such shop has a format."""
    features = _build_features()
    shop_features = filter_unique_shops(shops).withColumns(features)
    moments = [
        F.array(*(F.sum(F.col(name) ** power) for power in range(3))).alias(name)
        for name in features
    ]
    labelled = shop_features.filter(F.col("shop_format").isNotNull())
    model = labelled.groupBy("shop_format").agg(F.count("*").alias("shops"), *moments)
    is_own_format = F.equal_null("shop_format", "candidate.shop_format")
    # The log prior is null for a format with no other shops, which excludes it as a candidate.
    log_prior = F.log(F.col("candidate.shops") - is_own_format.cast("int"))
    score = log_prior + sum(_log_density(name, is_own_format) for name in features)
    best_candidate = F.max(
        F.when(F.col("score").isNotNull(), F.struct("score", "candidate.shop_format"))
    )
    return (
        shop_features.withColumn("candidates", distinct_values(model, F.struct("*")))
        .withColumn("candidate", F.explode_outer("candidates"))
        .withColumn("score", score)
        .groupBy("shop_id", "shop_format")
        .agg(best_candidate["shop_format"].alias("predicted_format"))
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled shops and the prediction accuracy on them."""
    return predictions.filter(F.col("shop_format").isNotNull()).agg(
        F.count("*").alias("labelled_shops"),
        F.avg(F.equal_null("shop_format", "predicted_format").cast("int")).alias(
            "held_out_accuracy"
        ),
    )
