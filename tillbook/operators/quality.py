"""Data quality checks for shop sales: values, barcodes, delivery latency and registry membership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.barcodes import barcode_key, classify_barcode
from tillbook.functions.dates import month_of
from tillbook.functions.money import from_cents, sum_or_zero
from tillbook.operators.lines import is_dated
from tillbook.operators.turnover import sum_columns
from tillbook.plans.joins import skew_join
from tillbook.plans.workspace import materialize
from tillbook.schemas import SALES_LINE_SCHEMA


def profile_by_shop(sales: DataFrame, vat_tolerance: float = 0.02) -> DataFrame:
    """Count duplicate, undated, incomplete and return lines, invalid barcodes and VAT mismatches per shop."""
    numeric_cols = ["quantity", "vat_rate", "unit_cost", "unit_gross", "unit_net"]
    expected_gross = F.col("unit_net") * (1 + F.col("vat_rate") / 100)
    checks = {
        "undated_lines": ~is_dated(),
        "bad_barcodes": barcode_key("ean").isNull(),
        "incomplete_lines": F.greatest(*map(F.isnull, numeric_cols)),
        "return_lines": F.col("quantity") < 0,
        "vat_mismatches": F.abs(expected_gross - F.col("unit_gross")) > vat_tolerance,
    }
    occurrences = F.col("count")
    return (
        sales.groupBy(*SALES_LINE_SCHEMA.names)
        .count()
        .groupBy("shop_id")
        .agg(
            F.sum(occurrences).alias("lines"),
            F.sum(occurrences - 1).alias("repeated_lines"),
            *(
                sum_or_zero(F.when(condition, occurrences)).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


def profile_barcodes(sales: DataFrame) -> DataFrame:
    """Return each raw barcode with its `product`, `kind`, usage counts and number of variant `spellings`."""
    # Non-numeric barcodes have a null product but are unrelated, so each gets its own window partition.
    product_window = Window.partitionBy(
        "product", F.when(F.col("product").isNull(), F.col("ean"))
    )
    return (
        sales.filter(F.col("ean").isNotNull())
        .groupBy("ean")
        .agg(F.count("*").alias("lines"), F.count_distinct("shop_id").alias("shops"))
        .withColumn("product", barcode_key("ean"))
        .select(
            "ean",
            "product",
            classify_barcode(F.col("product")).alias("kind"),
            "lines",
            "shops",
            F.count("*").over(product_window).alias("spellings"),
        )
    )


def find_sales_outside_membership(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Summarize sales not covered by the registry, by shop and reason: 'unknown_shop', 'no_company' or 'not_member'."""
    # Only the longest membership per join date matters, so each shop's array is bounded by the number of dates.
    end_day = F.coalesce(F.unix_date("left_on"), F.lit(2**31 - 1))
    memberships = (
        shops.groupBy("shop_id", F.unix_date("joined_on").alias("first"))
        .agg(
            F.max(end_day).alias("last"),
            F.bool_or(F.col("company").isNotNull()).alias("has_company"),
        )
        .groupBy("shop_id")
        .agg(
            F.collect_list(F.struct("first", "last")).alias("spans"),
            F.bool_or("has_company").alias("has_company"),
        )
    )
    is_member = F.exists(
        "spans",
        lambda span: F.unix_date("sale_date").between(span["first"], span["last"]),
    )
    reason = (
        F.when(F.col("has_company").isNull(), "unknown_shop")
        .when(~F.col("has_company"), "no_company")
        .when(is_dated() & ~F.coalesce(is_member, F.lit(False)), "not_member")
    )
    daily_totals = valid.groupBy("shop_id", "sale_date").agg(
        F.count("*").alias("lines"), *sum_columns("net_cents")
    )
    return (
        daily_totals.join(memberships, "shop_id", "left")
        .groupBy("shop_id", reason.alias("reason"))
        .agg(
            F.sum("lines").alias("lines"),
            from_cents(F.sum("net_cents")).alias("net_total"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
        )
        .filter(F.col("reason").isNotNull())
    )


def find_duplicate_files(sales: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of lines as an earlier file, regardless of line order.

    Files are compared by line count and two sums of 64-bit line hashes with different seeds.
    The sums are partially aggregated per task, so no file is sorted or collected into a single partition.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_cols = [*SALES_LINE_SCHEMA.names, *map(F.isnull, SALES_LINE_SCHEMA.names)]
    checksums = {
        f"sum_{seed}": F.sum(F.xxhash64(F.lit(seed), *hash_cols).cast("decimal(28, 0)"))
        for seed in (1, 2)
    }
    fingerprint_cols = ["lines", *checksums]
    deliveries = materialize(
        sales.groupBy("source_file").agg(
            F.min("received_at").alias("arrival"),
            F.count("*").alias("lines"),
            *(checksum.alias(name) for name, checksum in checksums.items()),
        )
    )
    originals = (
        deliveries.groupBy(*fingerprint_cols)
        .agg(
            F.min(F.struct("arrival", "source_file"))["source_file"].alias(
                "original_file"
            ),
            F.count("*").alias("files"),
        )
        .filter(F.col("files") > 1)
    )
    return (
        skew_join(deliveries, originals, fingerprint_cols)
        .filter(F.col("source_file") != F.col("original_file"))
        .select("source_file", "original_file", "lines")
    )


def compute_delivery_latency(sales: DataFrame, late_after_days: int = 10) -> DataFrame:
    """Summarize per shop and month how many days each date's data took to fully arrive and how often it spanned files."""
    daily_latency = (
        sales.filter(is_dated())
        .groupBy("shop_id", "sale_date")
        .agg(
            F.max("received_at").alias("complete_at"),
            F.count_distinct("source_file").alias("files"),
        )
        .withColumn("delay", F.datediff(F.col("complete_at").cast("date"), "sale_date"))
    )
    return daily_latency.groupBy("shop_id", month_of("sale_date").alias("month")).agg(
        F.count("*").cast("int").alias("days"),
        F.count_if(F.col("delay") > late_after_days).cast("int").alias("late_days"),
        F.count_if(F.col("files") > 1).cast("int").alias("split_days"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
    )
