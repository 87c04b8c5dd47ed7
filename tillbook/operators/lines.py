"""Line-level sales transformations: totals, product keys and anomaly detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.barcodes import barcode_key
from tillbook.functions.money import (
    from_cents,
    margin_percent,
    round_half_even,
    to_cents,
    to_decimal_cents,
)
from tillbook.operators.registry import attach_company
from tillbook.schemas import SALES_LINE_SCHEMA

# Lines with a gross total at or above this value are treated as till errors and excluded from all turnover.
ANOMALY_THRESHOLD = 10_000.0


def line_total(price_type: str) -> Column:
    """Return the unrounded line total at the 'cost', 'gross' or 'net' unit price."""
    return F.col(f"unit_{price_type}") * F.col("quantity")


def gross_total() -> Column:
    """Return the line total including VAT, rounded to cents."""
    return round_half_even(line_total("gross"))


def is_anomaly(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Check whether a line's gross total is at least `threshold`. Returned goods and null totals are not flagged."""
    return F.coalesce(gross_total() >= threshold, F.lit(False))


def is_dated() -> Column:
    """Check whether a line has a non-null `sale_date`."""
    return F.col("sale_date").isNotNull()


def is_priced_sale() -> Column:
    """Check whether a line has a positive quantity and gross price, which excludes returns and free items."""
    return (F.col("quantity") > 0) & (F.col("unit_gross") > 0)


def filter_anomalies(
    sales: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the anomalous lines with their `gross_total`."""
    return sales.filter(is_anomaly(threshold)).withColumn("gross_total", gross_total())


def valid_lines(sales: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Drop anomalies and add the line totals as `cost_cents`, `gross_cents` and `net_cents`."""
    totals = {
        f"{price_type}_cents": to_cents(line_total(price_type))
        for price_type in ("cost", "gross", "net")
    }
    return sales.filter(~is_anomaly(threshold)).withColumns(totals)


def with_barcode_key(lines: DataFrame, output_col: str = "product") -> DataFrame:
    """Add each line's numeric barcode key as `output_col`, or null if the barcode is not numeric.

    The key is wrapped in a generator (`explode`) so that it is parsed only once. Spark would otherwise inline
    the parsing into every filter on the key, including the null checks inferred from downstream joins.
    """
    return lines.withColumn(output_col, F.explode(F.array(barcode_key("ean"))))


def with_product(lines: DataFrame, output_col: str = "product") -> DataFrame:
    """Add the barcode key as `output_col` and drop lines without a numeric barcode."""
    return with_barcode_key(lines, output_col).filter(F.col(output_col).isNotNull())


def with_line_totals(sales: DataFrame) -> DataFrame:
    """Add cost, net and gross totals and the margin, then round every amount, quantity and rate to two decimals."""
    amounts = {
        name: F.col(name)
        for name in ("quantity", "vat_rate", "unit_cost", "unit_gross", "unit_net")
    }
    amounts |= {
        f"{price_type}_total": line_total(price_type)
        for price_type in ("cost", "net", "gross")
    }
    amounts["margin_pct"] = margin_percent(line_total("gross"), line_total("cost"))
    return sales.withColumns(
        {name: round_half_even(amount) for name, amount in amounts.items()}
    )


def build_line_report(
    sales: DataFrame, shops: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Enrich every line with its company, totals, margin and a `status` of 'valid' or 'anomaly'."""
    lines = attach_company(sales.select(*SALES_LINE_SCHEMA.names), shops)
    status = F.when(is_anomaly(threshold), "anomaly").otherwise("valid")
    return with_line_totals(lines.withColumn("status", status)).select(
        *lines.columns, "cost_total", "net_total", "gross_total", "margin_pct", "status"
    )


def summarize_anomalies_by_shop(
    sales: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Summarize anomalies per affected shop: count, total and maximum gross, and days with only anomalous lines."""
    anomaly_gross = F.when(is_anomaly(threshold), gross_total())
    daily_stats = sales.groupBy("shop_id", "sale_date").agg(
        F.count("*").alias("lines"),
        F.count(anomaly_gross).alias("anomalies"),
        F.sum(to_decimal_cents(anomaly_gross)).alias("gross_cents"),
        F.max(anomaly_gross).alias("largest_gross"),
    )
    return (
        daily_stats.groupBy("shop_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("anomalies").alias("anomalies"),
            from_cents(F.sum("gross_cents")).alias("anomaly_gross"),
            F.max("largest_gross").alias("largest_gross"),
            F.count_if(is_dated() & (F.col("anomalies") == F.col("lines"))).alias(
                "lost_days"
            ),
        )
        .filter(F.col("anomalies") > 0)
    )
