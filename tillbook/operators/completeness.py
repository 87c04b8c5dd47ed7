"""Sales data completeness by shop and day. A day counts as reported if it has a valid line.

A shop's reported days in each month are stored as an integer bitmask, so only one row per shop and month is
shuffled. The masks are expanded into shop-by-day grids as the last step.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_bitmask, day_range_bitmask, has_day, month_of
from tillbook.operators.lines import is_dated
from tillbook.operators.network import expand_membership_months
from tillbook.operators.registry import count_company_listings
from tillbook.plans.joins import distinct_values, skew_join
from tillbook.plans.workspace import materialize


def _build_shop_day_masks(valid: DataFrame) -> DataFrame:
    by_month = valid.filter(is_dated()).groupBy(
        "shop_id", month_of("sale_date").alias("month")
    )
    return by_month.agg(F.bit_or(day_bitmask("sale_date")).alias("shop_days"))


def get_reporting_shops(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Return shops that have a company and reported at least once, with their bitmasks in the `days_by_month` map.

    `companies` is the number of companies that list the shop, normally 1, and `company` is the last one by name.
    """
    shop_companies = (
        count_company_listings(shops)
        .groupBy("shop_id")
        .agg(
            F.max("company").alias("company"),
            F.count("*").cast("int").alias("companies"),
        )
    )
    shop_masks = (
        _build_shop_day_masks(valid)
        .groupBy("shop_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "shop_days"))).alias(
                "days_by_month"
            )
        )
    )
    return materialize(shop_masks.join(shop_companies, "shop_id"))


def _build_network_day_masks(reporting_shops: DataFrame) -> DataFrame:
    by_month = reporting_shops.select(
        F.explode("days_by_month").alias("month", "days")
    ).groupBy("month")
    return by_month.agg(F.bit_or("days").alias("network_days"))


def _build_month_grid(reporting_shops: DataFrame) -> DataFrame:
    """Pair every reporting shop with every reported month, adding the `shop_days` and `network_days` bitmasks."""
    return (
        reporting_shops.withColumn(
            "calendar",
            distinct_values(
                _build_network_day_masks(reporting_shops),
                F.struct("month", "network_days"),
            ),
        )
        .select("*", F.inline("calendar"))
        .withColumn("shop_days", F.zeroifnull(F.col("days_by_month")[F.col("month")]))
    )


def _reported_count(mask: Column | str, day: Column | int) -> Column:
    return F.when(has_day(mask, day), F.col("companies")).otherwise(0)


def build_daily_completeness(reporting_shops: DataFrame) -> DataFrame:
    """Return one row per shop from `get_reporting_shops` for every day on which any of them reported.

    `reported` is the number of companies that list the shop, or 0 if the shop did not report that day.
    """
    day = F.col("day")
    return (
        _build_month_grid(reporting_shops)
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(has_day("network_days", day))
        .select(
            "company",
            "shop_id",
            F.date_add("month", day - 1).alias("sale_date"),
            _reported_count("shop_days", day).alias("reported"),
        )
    )


def pivot_by_date(reporting_shops: DataFrame) -> DataFrame:
    """Return `build_daily_completeness` in wide format, one yyyy-MM-dd column per date, without shuffling shop rows."""
    date_cols = [
        _reported_count(F.col("days_by_month")[F.lit(month)], day).alias(
            month.replace(day=day).isoformat()
        )
        for month, network_mask in sorted(
            _build_network_day_masks(reporting_shops).collect()
        )
        for day in range(1, 32)
        if network_mask >> (day - 1) & 1
    ]
    return reporting_shops.select("company", "shop_id", *date_cols)


def build_month_matrix(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Return one row per shop and month with columns d01 to d31: 1 if reported, 0 if not, null if no shop reported."""
    day_cols = [
        F.when(
            has_day("network_days", day), has_day("shop_days", day).cast("int")
        ).alias(f"d{day:02d}")
        for day in range(1, 32)
    ]
    return _build_month_grid(get_reporting_shops(valid, shops)).select(
        "company", "shop_id", "month", *day_cols
    )


def compute_membership_completeness(
    valid: DataFrame, shops: DataFrame, months: Iterable[date]
) -> DataFrame:
    """Compute expected and reported membership days, and their ratio, per company, shop and month."""
    start_date = F.greatest("joined_on", "month")
    end_date = F.least("left_on", F.last_day("month"))
    expected_masks = (
        expand_membership_months(shops, months)
        .filter(F.col("shop_id").isNotNull() & (start_date <= end_date))
        .groupBy("company", "shop_id", "month")
        .agg(F.bit_or(day_range_bitmask(start_date, end_date)).alias("member_days"))
    )
    reported_mask = F.col("member_days").bitwiseAND(F.zeroifnull("shop_days"))
    return (
        expected_masks.join(_build_shop_day_masks(valid), ["shop_id", "month"], "left")
        .select(
            "company",
            "shop_id",
            "month",
            F.bit_count("member_days").alias("days_expected"),
            F.bit_count(reported_mask).alias("days_reported"),
        )
        .withColumn("completeness", F.col("days_reported") / F.col("days_expected"))
    )


def find_reporting_gaps(valid: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` after a shop's first report, counting only days on which other shops reported.

    All reported dates are indexed in order, so a gap shows up as a jump between a shop's consecutive indices.
    """
    reports = materialize(
        valid.filter(is_dated()).select("shop_id", "sale_date").distinct()
    )
    day_index = F.col("number")
    calendar = (
        reports.agg(F.sort_array(F.collect_set("sale_date")).alias("days"))
        .select("days", F.posexplode("days").alias("number", "sale_date"))
        .select(
            "sale_date",
            F.struct(day_index, F.get("days", day_index - 1).alias("day_before")).alias(
                "report"
            ),
            F.struct(
                F.size("days").alias("number"), F.array_max("days").alias("day_before")
            ).alias("end"),
            F.get("days", day_index + 1).alias("day_after"),
        )
    )
    gap_end = F.coalesce("next_report", "end")
    return (
        skew_join(reports, calendar, ["sale_date"])
        .withColumn(
            "next_report",
            F.lead("report").over(Window.partitionBy("shop_id").orderBy("sale_date")),
        )
        .select(
            "shop_id",
            F.col("day_after").alias("first_day"),
            gap_end["day_before"].alias("last_day"),
            (gap_end["number"] - F.col("report.number") - 1).alias("days"),
            F.col("next_report").isNull().alias("ongoing"),
        )
        .filter(F.col("days") >= min_days)
    )
