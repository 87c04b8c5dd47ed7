"""Similarity search, estimation and machine learning jobs. See `tillbook.models` for each method."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.jobs.period import FORECAST_CUTOFF, REPORTING_PERIOD_END
from tillbook.models import (
    departures,
    forecast,
    formats,
    line_scores,
    mirrors,
    missing_turnover,
    peers,
    promo_effects,
    segments,
)
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_promotions, read_sales, read_shops


def similar_shops(
    spark: SparkSession, tables_dir: str, *, list_length: int = 5
) -> DataFrame:
    """Find each shop's nearest neighbours by assortment similarity, as a peer group for benchmarking."""
    return peers.find_nearest_peers(read_sales(spark, tables_dir), list_length)


def mirrored_feed_groups(
    spark: SparkSession, tables_dir: str, *, min_overlap_pct: int = 70
) -> DataFrame:
    """Group shops linked directly or transitively by near-duplicate sales feeds, which inflate turnover."""
    return mirrors.find_mirrored_groups(read_sales(spark, tables_dir), min_overlap_pct)


def estimate_missing_turnover(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Impute turnover for each unreported day from the shop's baseline and the network's level on that day."""
    return missing_turnover.estimate_missing_days(
        read_valid_sales(spark, tables_dir, threshold)
    )


def turnover_forecast(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each shop's net sales for the two weeks from `cutoff`, alongside actuals where available."""
    return forecast.forecast_daily_sales(
        read_valid_sales(spark, tables_dir, threshold), cutoff
    )


def shop_segments(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster shops into five segments by weekly sales profile and write the segment centroids."""
    segments_df = segments.with_segments(
        segments.build_weekly_profiles(read_sales(spark, tables_dir))
    )
    Output.at(spark, output_dir).write_table(
        "segment_centres", segments.compute_segment_centroids(segments_df)
    )
    return segments_df


def shop_departure_risk(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORTING_PERIOD_END,
) -> DataFrame:
    """Predict each shop's churn risk and write the scores and their evaluation metrics."""
    output = Output.at(spark, output_dir)
    risks_df = output.write_table(
        "departure_risks",
        departures.predict_departure_risks(read_shops(spark, tables_dir), as_of),
    )
    output.write_table(
        "departure_risk_quality", departures.evaluate_risk_predictions(risks_df)
    )
    return risks_df


def predict_shop_format(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a format for shops that lack one or appear mislabelled, and write the holdout accuracy."""
    output = Output.at(spark, output_dir)
    predictions_df = output.write_table(
        "predicted_formats", formats.predict_formats(read_shops(spark, tables_dir))
    )
    output.write_table(
        "format_prediction_quality", formats.evaluate_predictions(predictions_df)
    )
    return predictions_df


def learned_line_anomalies(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    unusual_from: float = line_scores.OUTLIER_SCORE_THRESHOLD,
) -> DataFrame:
    """Score sales lines for anomalies using product baselines and shop biases, and write both for reuse."""
    output = Output.at(spark, output_dir)
    sales_df = read_sales(spark, tables_dir)
    baselines_df = output.write_table(
        "product_norms", line_scores.compute_product_baselines(sales_df)
    )
    biases_df = output.write_table(
        "shop_habits", line_scores.compute_shop_biases(sales_df, baselines_df)
    )
    return line_scores.score_lines(sales_df, baselines_df, biases_df, unusual_from)


def promo_incremental_effect(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Estimate each promotion's incremental effect, net of trend, weekday, overlaps and cannibalisation."""
    valid_df = read_valid_sales(spark, tables_dir, threshold)
    shops_df = read_shops(spark, tables_dir)
    return promo_effects.estimate_incremental_effects(
        valid_df, shops_df, read_promotions(spark, tables_dir)
    )
