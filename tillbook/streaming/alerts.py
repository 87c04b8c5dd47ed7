"""Streaming alerts on sales lines: till errors, overcharging and shops that stop sending data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import lines, promotions, silence
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.operators.silence import SILENCE_HOURS
from tillbook.plans.workspace import write_scratch_table
from tillbook.sinks.output import Output
from tillbook.sinks.stored_table import make_upsert_merge
from tillbook.sources.tables import read_promotions, read_shops
from tillbook.streaming.queries import (
    FILES_PER_BATCH,
    append_to_table,
    run_queries,
    stream_sales,
)


def stream_anomaly_split(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Route each incoming sales line to the `valid_lines` or `anomalies` table, and return the anomalies."""
    output = Output.at(spark, output_dir)
    sales_df = stream_sales(spark, tables_dir, files_per_batch)
    anomalies_df = lines.filter_anomalies(sales_df, threshold)
    valid_df = sales_df.filter(~lines.is_anomaly(threshold)).withColumn(
        "gross_total", lines.gross_total()
    )
    run_queries(
        output,
        interval,
        anomalies=append_to_table(anomalies_df, output, "anomalies"),
        valid_lines=append_to_table(valid_df, output, "valid_lines"),
    )
    return output.read_table("anomalies", anomalies_df.schema)


def stream_promo_breaches(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming sales line priced above the effective promotional price."""
    output = Output.at(spark, output_dir)
    prices_df = write_scratch_table(
        promotions.build_effective_prices(read_promotions(spark, tables_dir)),
        "prices-in-force",
    )
    sales_df = lines.valid_lines(
        stream_sales(spark, tables_dir, files_per_batch), threshold
    )
    alerts_df = promotions.find_price_breaches(
        sales_df, read_shops(spark, tables_dir), prices_df
    )
    run_queries(
        output,
        interval,
        promo_breaches=append_to_table(alerts_df, output, "promo_breaches"),
    )
    return output.read_table("promo_breaches", alerts_df.schema)


def stream_silent_shops(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    silence_hours: int = SILENCE_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Alert when a previously active shop sends no data for `silence_hours`, and record when it resumes.

    The default threshold is ten days. The query is stateless: each shop's delivery sessions are kept in a stored
    table, and a micro-batch recomputes only the shops that sent data or became overdue. An out-of-order delivery
    still merges two sessions and withdraws the alert for the gap between them.
    """
    output = Output.at(spark, output_dir)
    sessions = output.stored_table(
        "delivery_spells",
        silence.SESSION_SCHEMA,
        partial(silence.join_spells, hours=silence_hours),
    )
    alerts = output.stored_table(
        "silent_shops", silence.ALERT_SCHEMA, make_upsert_merge("shop_id", "last_heard")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions_df = write_scratch_table(
            silence.sessionize_deliveries(batch_df, silence_hours), "spells"
        )
        previous_max_ts, max_ts = (
            df.agg(F.max("last")).scalar()
            for df in (sessions.unmerged(), sessions.unmerged().union(new_sessions_df))
        )
        overdue_df = sessions.unmerged().filter(
            silence.is_overdue(max_ts, silence_hours)
            & ~silence.is_overdue(previous_max_ts, silence_hours)
        )
        affected_shops_df = write_scratch_table(
            new_sessions_df.union(overdue_df).select("shop_id").distinct(),
            "affected-shops",
        )
        merged_sessions_df = silence.join_spells(
            sessions.read(affected_shops_df).union(new_sessions_df), silence_hours
        )
        expected_alerts_df = silence.build_alerts(
            merged_sessions_df, max_ts, silence_hours
        )
        # Commit alerts first, so a batch replayed after a restart still sees the previous session state.
        alerts.update(
            silence.diff_alerts(alerts.read(affected_shops_df), expected_alerts_df),
            name=f"batch-{batch_id}",
        )
        sessions.update(new_sessions_df, name=f"batch-{batch_id}")

    deliveries_df = stream_sales(spark, tables_dir, files_per_batch).select(
        "shop_id", "received_at"
    )
    run_queries(
        output,
        interval,
        silent_shops=deliveries_df.writeStream.foreachBatch(process_batch),
    )
    return alerts.read().filter(~F.col("withdrawn")).drop("withdrawn")
