"""Outlier scores for each sales line's quantity, price and margin, relative to its product and shop.

Measures are log-transformed, so values ten times too high and ten times too low score the same. A product's
baseline is its median and spread, both of which are robust to outliers. A shop's bias is its median residual from
those baselines; subtracting it avoids flagging a wholesaler's quantities or an expensive shop's prices.
Products with too few lines use wider fallback baselines: the network-wide quantity and margin, and a price inferred
from the line's own cost or, if that is missing, the network-wide price distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.barcodes import barcode_key
from tillbook.plans.joins import skew_join

OUTLIER_SCORE_THRESHOLD = 6.0

# Prior spread of each log measure, before a product's own lines are taken into account.
_DEFAULT_SPREADS = {"quantity": 0.6, "price": 0.1, "margin": 0.1}
# Multipliers on the default spreads: a floor for zero-variance products, and the width of fallback baselines.
_MIN_SPREAD_FACTOR = 0.75
_FALLBACK_SPREAD_FACTOR = 1.5
# Spread of a price inferred from cost and VAT, wider than that of the underlying margin.
_INFERRED_PRICE_SPREAD = 0.2
# Weight of the priors (default spreads and zero shop bias), as an equivalent number of lines.
_PRIOR_LINES = 10
# Minimum sample size for the median to be robust to an outlier.
_MIN_LINES = 3
# Histogram bin width. Binning keeps a product's histogram small regardless of its sales volume.
_BIN_WIDTH = 0.01
# The 16th and 84th percentiles of a normal distribution lie one standard deviation from its median.
_PERCENTILES = [0.16, 0.5, 0.84]
# Sentinel key for lines without a usable barcode. They are scored together but share no price baseline.
_NO_PRODUCT = -1
_PRICE_BASELINE_TYPE = "struct<basis: string, centre: double, spread: double>"


def _with_measures(sales: DataFrame) -> DataFrame:
    """Add `product` and the three log measures. Small offsets make zeros extreme values rather than nulls."""
    return sales.withColumns(
        {
            "product": F.coalesce(barcode_key("ean"), F.lit(_NO_PRODUCT)),
            "log_quantity": F.log(F.abs("quantity") + 0.1),
            "log_price": F.log(F.abs("unit_gross") + 0.01),
            "log_margin": F.log(
                (F.abs("unit_net") + 0.01) / (F.abs("unit_cost") + 0.01)
            ),
        }
    )


def _summarize_distributions(
    lines: DataFrame, group_key: str, column_template: str
) -> DataFrame:
    """Return a struct of `lines`, `median` and `spread` per group and measure. `column_template` is a format string."""
    bins = F.array(
        *(
            F.rint(F.col(column_template.format(name)) / _BIN_WIDTH)
            for name in _DEFAULT_SPREADS
        )
    )
    binned = lines.select(
        group_key, F.posexplode(bins).alias("measure", "bin")
    ).dropna()
    histograms = binned.groupBy(group_key, "measure", "bin").count()
    summaries = []
    for measure_index, name in enumerate(_DEFAULT_SPREADS):
        weight = F.when(F.col("measure") == measure_index, F.col("count")).otherwise(0)
        low, median, high = (
            F.percentile("bin", _PERCENTILES, weight)[i] * _BIN_WIDTH for i in range(3)
        )
        fields = (
            F.sum(weight).alias("lines"),
            median.alias("median"),
            ((high - low) / 2).alias("spread"),
        )
        summaries.append(F.struct(*fields).alias(name))
    return histograms.groupBy(group_key).agg(*summaries)


def _shrink_to_prior(measure: str, estimate: Column, prior: float) -> Column:
    line_count = F.col(f"{measure}.lines")
    return (line_count * estimate + _PRIOR_LINES * prior) / (line_count + _PRIOR_LINES)


def compute_product_baselines(sales: DataFrame) -> DataFrame:
    """Compute `<measure>_centre` and `<measure>_spread` per `product`, or null if it has too few lines."""
    baseline_cols = []
    for name, default_spread in _DEFAULT_SPREADS.items():
        has_baseline = F.col(f"{name}.lines") >= _MIN_LINES
        if name == "price":
            has_baseline &= F.col("product") != _NO_PRODUCT
        spread = _shrink_to_prior(
            name,
            F.greatest(f"{name}.spread", F.lit(default_spread * _MIN_SPREAD_FACTOR)),
            default_spread,
        )
        baseline_cols.append(
            F.when(has_baseline, F.col(f"{name}.median")).alias(f"{name}_centre")
        )
        baseline_cols.append(F.when(has_baseline, spread).alias(f"{name}_spread"))
    return _summarize_distributions(_with_measures(sales), "product", "log_{}").select(
        "product", *baseline_cols
    )


def _with_residuals(sales: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `<measure>_gap`, the residual from the product or fallback baseline, and the `price_basis` used."""
    mean_centres = [F.avg(f"{name}_centre").alias(name) for name in _DEFAULT_SPREADS]
    network_stats = baselines.agg(
        F.struct(*mean_centres, F.stddev("price_centre").alias("price_spread"))
    ).scalar()
    lines = skew_join(_with_measures(sales), baselines, ["product"], "left").withColumn(
        "network", network_stats
    )
    inferred_log_price = (
        F.log("unit_cost")
        + F.col("network.margin")
        + F.log1p(F.zeroifnull("vat_rate") / 100)
    )
    price_baselines = {
        "product": (F.col("price_centre"), F.col("price_spread")),
        "cost": (inferred_log_price, F.lit(_INFERRED_PRICE_SPREAD)),
        "network": (
            F.col("network.price"),
            F.hypot("network.price_spread", F.lit(_INFERRED_PRICE_SPREAD)),
        ),
    }
    price_candidates = (
        F.when(
            F.isnotnull(centre + spread),
            F.struct(F.lit(basis), centre, spread).cast(_PRICE_BASELINE_TYPE),
        )
        for basis, (centre, spread) in price_baselines.items()
    )
    resolved_cols = {
        "price_basis": F.when(
            F.isnotnull("log_price"), F.coalesce("norm.basis", F.lit("not_judged"))
        ),
        "price_centre": F.col("norm.centre"),
        "price_spread": F.col("norm.spread"),
    }
    for name in ("quantity", "margin"):
        resolved_cols[f"{name}_centre"] = F.coalesce(
            f"{name}_centre", F.col("network")[name]
        )
        resolved_cols[f"{name}_spread"] = F.coalesce(
            f"{name}_spread", F.lit(_DEFAULT_SPREADS[name] * _FALLBACK_SPREAD_FACTOR)
        )
    lines = lines.withColumn("norm", F.coalesce(*price_candidates)).withColumns(
        resolved_cols
    )
    return lines.withColumns(
        {
            f"{name}_gap": F.col(f"log_{name}") - F.col(f"{name}_centre")
            for name in _DEFAULT_SPREADS
        }
    )


def compute_shop_biases(sales: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each shop's bias, `<measure>_habit`: its median residual, shrunk towards zero for small samples."""
    bias_cols = [
        _shrink_to_prior(name, F.col(f"{name}.median"), 0).alias(f"{name}_habit")
        for name in _DEFAULT_SPREADS
    ]
    return _summarize_distributions(
        _with_residuals(sales, baselines), "shop_id", "{}_gap"
    ).select("shop_id", *bias_cols)


def score_lines(
    sales: DataFrame,
    baselines: DataFrame,
    shop_biases: DataFrame,
    threshold: float = OUTLIER_SCORE_THRESHOLD,
) -> DataFrame:
    """Add a z-score per measure, the largest absolute z-score as `score`, and an outlier flag with its `reason`.

    A z-score is null if the measure has no baseline or no value; a line with only nulls scores 0. `price_basis`
    identifies the price baseline used: 'product', 'cost', 'network', or 'not_judged' if none was available.
    """
    z_scores = {
        f"{name}_z": (F.col(f"{name}_gap") - F.zeroifnull(f"{name}_habit"))
        / F.col(f"{name}_spread")
        for name in _DEFAULT_SPREADS
    }
    reasons = [
        F.when(F.col(f"{name}_z") * sign == F.col("score"), f"{direction}_{name}")
        for name in _DEFAULT_SPREADS
        for direction, sign in (("high", 1), ("low", -1))
    ]
    is_outlier = F.col("score") >= threshold
    return (
        skew_join(_with_residuals(sales, baselines), shop_biases, ["shop_id"], "left")
        .withColumns(z_scores)
        .withColumn("score", F.greatest(*map(F.abs, z_scores), F.lit(0.0)))
        .select(
            *sales.columns,
            *z_scores,
            "price_basis",
            "score",
            is_outlier.alias("is_unusual"),
            F.when(is_outlier, F.coalesce(*reasons)).alias("reason"),
        )
    )
