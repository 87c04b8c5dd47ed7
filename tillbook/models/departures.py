"""Shop departure (churn) risk, predicted by logistic regression on registry attributes.

Uses k-fold cross-validation: shops are split into folds by id, and each fold is scored by a model trained on
the others. Every prediction is therefore out-of-fold, so all of them can be used to evaluate the model.
"""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.registry import (
    filter_clean_shops,
    is_active,
    filter_unique_shops,
)
from tillbook.plans.windows import SlicedWindow
from tillbook.plans.workspace import materialize, run_concurrently

_CATEGORICAL_COLUMNS = ["company", "shop_format", "stock_software", "promo_standard"]
_SIZE_COLUMNS = ["sales_area", "total_area", "tills", "employees", "apprentices"]
_REG_PARAM = 0.02


def predict_departure_risks(
    shops: DataFrame, as_of: date, n_folds: int = 5
) -> DataFrame:
    """Return the `departed` label and predicted departure `risk` for each clean, uniquely listed shop."""
    examples = materialize(
        _build_training_examples(shops, as_of).withColumn(
            "fold", F.pmod(F.xxhash64("shop_id"), n_folds)
        )
    )
    fold_counts = (
        examples.groupBy("fold")
        .agg(F.count("*").alias("shops"), F.count_if("departed").alias("left"))
        .collect()
    )

    def score_fold(fold: int) -> DataFrame:
        train_counts = [row for row in fold_counts if row.fold != fold]
        n_train = sum(row.shops for row in train_counts)
        n_departed = sum(row.left for row in train_counts)
        held_out = examples.filter(F.col("fold") == fold)
        if n_departed in (0, n_train):
            return held_out.select(
                "shop_id",
                "departed",
                F.lit((n_departed + 1) / (n_train + 2)).alias("risk"),
            )
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(
            examples.filter(F.col("fold") != fold)
        )
        with_feature_array = held_out.withColumn(
            "features", vector_to_array("features")
        )
        return with_feature_array.select(
            "shop_id",
            "departed",
            _predict_probability(model, F.col("features")).alias("risk"),
        )

    fold_predictions = run_concurrently(
        shops.sparkSession, *(partial(score_fold, fold) for fold in range(n_folds))
    )
    return reduce(DataFrame.unionByName, fold_predictions)


def _predict_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Compute the predicted probability directly from the model's coefficients and intercept.

    `model.transform` would serialize the session into the tasks, which fails once it has used an `Observation`.
    """
    terms = (
        features[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
        if weight
    )
    margin = F.aggregate(
        F.array(*terms, F.lit(model.intercept)),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )
    return 1 - 1 / (1 + F.exp(margin))


def _build_training_examples(shops: DataFrame, as_of: date) -> DataFrame:
    """Build labelled feature vectors from mean-imputed log sizes, log years since joining and categorical columns."""
    eligible = filter_clean_shops(filter_unique_shops(shops)).withColumns(
        {name: F.log1p(name) for name in _SIZE_COLUMNS}
    )
    means = eligible.agg(
        F.struct(*(F.avg(name).alias(name) for name in _SIZE_COLUMNS))
    ).scalar()
    numeric_features = {
        name: F.coalesce(name, F.col("means")[name], F.lit(0.0))
        for name in _SIZE_COLUMNS
    }
    numeric_features["years"] = F.log1p(
        F.greatest(F.datediff(F.lit(as_of), "joined_on"), F.lit(0)) / 365.25
    )
    hasher = FeatureHasher(
        inputCols=[*numeric_features, *_CATEGORICAL_COLUMNS],
        outputCol="features",
        numFeatures=2048,
    )
    return hasher.transform(
        eligible.withColumn("means", means).withColumns(numeric_features)
    ).select(
        "shop_id",
        "features",
        (~is_active()).alias("departed"),
        (~is_active()).cast("double").alias("label"),
    )


def evaluate_risk_predictions(risks: DataFrame) -> DataFrame:
    """Return one row with the shop count, ROC AUC (ties count half), mean predicted risk and actual departure rate."""
    risk_window = SlicedWindow(["model"], ["risk"])
    counts_by_risk = risks.groupBy(F.lit("departures").alias("model"), "risk").agg(
        F.count_if("departed").cast("double").alias("left"),
        F.count_if(~F.col("departed")).alias("stayed"),
    )
    n_shops = F.col("left") + F.col("stayed")
    concordant_pairs = F.col("left") * (F.col("stayed_so_far") - F.col("stayed") / 2)
    return risk_window.running_sums(
        risk_window.slice(counts_by_risk), stayed_so_far=F.col("stayed")
    ).agg(
        F.zeroifnull(F.sum(n_shops)).cast("long").alias("shops"),
        F.try_divide(F.sum(concordant_pairs), F.sum("left") * F.sum("stayed")).alias(
            "held_out_auc"
        ),
        (F.sum(F.col("risk") * n_shops) / F.sum(n_shops)).alias("mean_risk"),
        (F.sum("left") / F.sum(n_shops)).alias("departed_share"),
    )
