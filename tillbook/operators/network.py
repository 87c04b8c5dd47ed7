"""Network size and composition metrics, derived from the registry only. Each clean row counts as one shop."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_months, month_of
from tillbook.functions.money import percent, round_half_even
from tillbook.operators.registry import filter_clean_shops, is_active
from tillbook.plans.joins import distinct_values


def _count_membership_changes(
    shops: DataFrame, period_col: str, to_period: Callable[[str], Column]
) -> DataFrame:
    """Count the shops that `joined` and `departed` per company and period, in one pass over the registry."""
    return (
        filter_clean_shops(shops)
        .unpivot("company", ["joined_on", "left_on"], "event", "day")
        .filter(F.col("day").isNotNull())
        .groupBy("company", to_period("day").alias(period_col))
        .agg(
            F.count_if(F.col("event") == "joined_on").alias("joined"),
            F.count_if(F.col("event") == "left_on").alias("departed"),
        )
    )


def compute_expansion_by_year(shops: DataFrame) -> DataFrame:
    """Count the shops that joined and left each company per year, omitting years without changes."""
    return _count_membership_changes(shops, "year", F.year)


def count_members_by_month(shops: DataFrame) -> DataFrame:
    """Count each company's month-end `members`, from its first membership change to the network's latest."""
    changes = _count_membership_changes(shops, "month", month_of)
    last_month = (
        filter_clean_shops(shops)
        .agg(F.max(month_of(F.greatest("joined_on", "left_on"))))
        .scalar()
    )
    company_window = Window.partitionBy("company").orderBy("month")
    intervals = changes.withColumns(
        {
            "members": F.sum(F.col("joined") - F.col("departed")).over(company_window),
            "next_movement": F.lead("month").over(company_window),
        }
    ).withColumn(
        "steady_until", F.coalesce(F.add_months("next_movement", -1), last_month)
    )
    months = F.posexplode(
        F.sequence("month", "steady_until", F.expr("INTERVAL 1 MONTH"))
    )
    return intervals.select(
        "company", "joined", "departed", "members", months.alias("age", "month")
    ).select(
        "company",
        "month",
        *(
            F.when(F.col("age") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("joined", "departed")
        ),
        "members",
    )


def count_active_shops(shops: DataFrame) -> DataFrame:
    """Count active shops per company, including zero counts. `position` ranks the companies by name."""
    counts = (
        filter_clean_shops(shops)
        .groupBy("company")
        .agg(F.count_if(is_active()).alias("active_shops"))
    )
    # The network has only a few companies, so collecting them into one sorted array is safe.
    sorted_counts = counts.agg(
        F.sort_array(F.collect_list(F.struct("company", "active_shops"))).alias(
            "companies"
        )
    )
    return sorted_counts.select(
        F.posexplode("companies").alias("index", "entry")
    ).select("entry.*", (F.col("index") + 1).alias("position"))


def count_shops_by_format(shops: DataFrame) -> DataFrame:
    """Count active `shops` per company and format, filling missing combinations with zero."""
    clean_shops = filter_clean_shops(shops)
    # Each company's map stays small: one entry per format, and the network has only a few formats.
    by_company = (
        clean_shops.groupBy("company", "shop_format")
        .agg(F.count_if(is_active()).alias("shops"))
        .groupBy("company")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shop_format", "shops"))).alias(
                "counts"
            )
        )
    )
    return (
        by_company.withColumn("formats", distinct_values(clean_shops, "shop_format"))
        .select("company", "counts", F.explode("formats").alias("shop_format"))
        .select(
            "company",
            "shop_format",
            F.zeroifnull(F.col("counts")[F.col("shop_format")]).alias("shops"),
        )
    )


def format_share_label(share_pct: Column, count: Column) -> Column:
    """Format a pie chart label with the share above the count, or return null if the share is null."""
    return F.when(
        share_pct.isNotNull(), F.format_string("%.1f%%\n%d", share_pct, count)
    )


def format_mix(shops: DataFrame) -> DataFrame:
    """Compute each format's share of its company's active shops, with a chart label and rank (largest first)."""
    company_window = Window.partitionBy("company")
    share = round_half_even(
        percent("shops", F.sum("shops").over(company_window)), places=1
    )
    return (
        count_shops_by_format(shops)
        .withColumn("share_pct", share)
        .withColumn("label", format_share_label(F.col("share_pct"), F.col("shops")))
        .withColumn(
            "position",
            F.row_number().over(company_window.orderBy(F.desc("shops"), "shop_format")),
        )
    )


def expand_membership_months(shops: DataFrame, months: Iterable[date]) -> DataFrame:
    """Explode each clean shop into one row per given `month` in which it was a member for at least one day."""
    return (
        filter_clean_shops(shops)
        .withColumn("month", explode_months(months))
        .filter(
            (F.col("joined_on") <= F.last_day("month"))
            & (is_active() | (F.col("left_on") >= F.col("month")))
        )
        .select(
            "month",
            "shop_id",
            "shop_name",
            "company",
            "shop_format",
            "joined_on",
            "left_on",
        )
    )


def estimate_survival_by_format(shops: DataFrame, as_of: date) -> DataFrame:
    """Estimate Kaplan-Meier curves of shop tenure per format. Shops still active on `as_of` are right-censored."""
    joined_on = F.col("joined_on")
    left_on = F.col("left_on")
    as_of_date = F.lit(as_of)
    tenures = (
        filter_clean_shops(shops)
        .filter((joined_on <= as_of_date) & (left_on.isNull() | (left_on >= joined_on)))
        .groupBy(
            "shop_format",
            F.datediff(F.least(left_on, as_of_date), joined_on).alias("tenure_days"),
        )
        .agg(
            F.count("*").alias("ended"),
            F.count_if(left_on <= as_of_date).alias("departures"),
        )
    )
    # Each window partition has one row per distinct tenure in days, regardless of the number of shops.
    format_window = Window.partitionBy("shop_format")
    conditional_survival = 1 - F.col("departures") / F.col("at_risk")
    return (
        tenures.withColumn(
            "at_risk", F.sum("ended").over(format_window.orderBy(F.desc("tenure_days")))
        )
        .filter(F.col("departures") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(format_window.orderBy("tenure_days")),
        )
        .select("shop_format", "tenure_days", "at_risk", "departures", "survival")
    )
