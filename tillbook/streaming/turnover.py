"""Incremental turnover aggregation over the sales line stream.

Files can arrive weeks late and must still be counted, so no watermark could safely evict aggregation
state. Instead, each micro-batch is aggregated independently and stored as an additive layer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_week
from tillbook.functions.money import from_cents, sum_or_zero
from tillbook.operators.lines import ANOMALY_THRESHOLD, is_dated, valid_lines
from tillbook.operators.turnover import (
    CENTS_COLUMNS,
    aggregate_daily_cents,
    convert_cents_to_currency,
)
from tillbook.sinks.output import Output
from tillbook.sinks.stored_table import make_sum_merge
from tillbook.sources.tables import read_shops
from tillbook.streaming.queries import (
    FILES_PER_BATCH,
    append_to_table,
    run_queries,
    stream_sales,
)

GRACE_DAYS = 3


def stream_daily_turnover(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily turnover per shop, including all late-arriving lines."""
    output = Output.at(spark, output_dir)
    shops_df = read_shops(spark, tables_dir)
    valid_lines_df = valid_lines(
        stream_sales(spark, tables_dir, files_per_batch), threshold
    )
    merge_by_day = make_sum_merge("company", "shop_id", "sale_date")
    daily_table = output.stored_table(
        "daily_turnover",
        aggregate_daily_cents(valid_lines_df, shops_df).schema,
        merge_by_day,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.update(
            aggregate_daily_cents(batch_df, shops_df), name=f"batch-{batch_id}"
        )

    writer = valid_lines_df.select(
        "shop_id", "sale_date", *CENTS_COLUMNS
    ).writeStream.foreachBatch(process_batch)
    run_queries(output, interval, daily_turnover=writer)
    return convert_cents_to_currency(daily_table.read())


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Return whether a line arrived after the end of its sales week (Monday to Sunday) plus the grace period."""
    return F.col("received_at").cast("date") >= F.date_add(
        truncate_to_week("sale_date"), 7 + grace_days
    )


def aggregate_weekly_turnover(
    valid_lines_df: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Aggregate line counts and net cents per shop and week, separately for on-time and late lines."""
    status_conditions = {"closed": ~is_late(grace_days), "late": is_late(grace_days)}
    agg_exprs = []
    for status, condition in status_conditions.items():
        agg_exprs.append(F.count_if(condition).alias(f"{status}_lines"))
        agg_exprs.append(
            sum_or_zero(F.when(condition, F.col("net_cents"))).alias(f"{status}_cents")
        )
    return (
        valid_lines_df.filter(is_dated())
        .groupBy("shop_id", truncate_to_week("sale_date").alias("week"))
        .agg(*agg_exprs)
    )


def stream_weekly_close(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    grace_days: int = GRACE_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Close each sales week after its grace period and record late lines separately from the closed totals."""
    output = Output.at(spark, output_dir)
    valid_lines_df = valid_lines(
        stream_sales(spark, tables_dir, files_per_batch), threshold
    )
    weekly_table = output.stored_table(
        "weekly_close",
        aggregate_weekly_turnover(valid_lines_df).schema,
        make_sum_merge("shop_id", "week"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_table.update(
            aggregate_weekly_turnover(batch_df, grace_days), name=f"batch-{batch_id}"
        )

    weekly_writer = valid_lines_df.select(
        "shop_id", "sale_date", "received_at", "net_cents"
    ).writeStream.foreachBatch(process_batch)
    late_lines_writer = append_to_table(
        convert_cents_to_currency(valid_lines_df.filter(is_late(grace_days))),
        output,
        "late_lines",
    )
    run_queries(
        output, interval, weekly_close=weekly_writer, late_lines=late_lines_writer
    )
    return weekly_table.read().select(
        "shop_id",
        "week",
        "closed_lines",
        from_cents("closed_cents").alias("closed_net"),
        "late_lines",
        from_cents("late_cents").alias("late_net"),
    )
