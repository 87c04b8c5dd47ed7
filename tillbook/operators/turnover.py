"""Turnover by day, month, company and format.

Lines are always aggregated per shop first. Map-side aggregation reduces even a shop with a third of all lines
to one row per day per task before the first shuffle, and per-shop windows process only the aggregated rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import from_cents, sum_or_zero, to_cents, to_decimal_cents
from tillbook.operators.lines import ANOMALY_THRESHOLD, is_anomaly, is_dated, line_total
from tillbook.operators.registry import count_company_listings, attribute_to_companies
from tillbook.plans.joins import skew_join

CENTS_COLUMNS = ("cost_cents", "gross_cents", "net_cents")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and treating nulls as zero."""
    return [sum_or_zero(name).alias(name) for name in names]


def convert_cents_to_currency(df: DataFrame) -> DataFrame:
    """Replace every `<x>_cents` column with `<x>_total`, in currency units."""
    cents_cols = [name for name in df.columns if name.endswith("_cents")]
    converted = df.withColumns({name: from_cents(name) for name in cents_cols})
    return converted.withColumnsRenamed(
        {name: name.removesuffix("_cents") + "_total" for name in cents_cols}
    )


def shop_days(valid: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Count `lines` and sum cost, gross and net cents for each shop and day with a valid line."""
    by_day = valid.filter(is_dated()).groupBy(*also_by, "shop_id", "sale_date")
    return by_day.agg(F.count("*").alias("lines"), *sum_columns(*CENTS_COLUMNS))


def aggregate_daily_cents(
    valid: DataFrame, shops: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum cost, gross and net cents per company, shop and day. Results are additive across batches."""
    attributed = attribute_to_companies(shop_days(valid, also_by), shops, CENTS_COLUMNS)
    return attributed.select(
        *also_by, "company", "shop_id", "sale_date", *CENTS_COLUMNS
    )


def compute_daily_turnover(
    valid: DataFrame, shops: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute turnover per company, shop and day. Pass `also_by=["source_file"]` to also group by delivery."""
    return convert_cents_to_currency(aggregate_daily_cents(valid, shops, also_by))


def arrival_month() -> Column:
    """Return the month in which a line was received, which identifies the `run` that ingests it."""
    return month_of(F.col("received_at").cast("date")).alias("run")


def aggregate_by_run(valid: DataFrame, run_months: Iterable[date]) -> DataFrame:
    """Apply `shop_days` to lines received in `run_months`, also grouping by `run`."""
    received_at = F.col("received_at")
    predicate = F.lit(False)
    for month in run_months:
        # Range predicates on the raw column are pushed down, so the scan skips files and row groups of other months.
        start = F.lit(month).cast("timestamp_ntz")
        end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
        predicate |= (received_at >= start) & (received_at < end)
    return shop_days(
        valid.filter(predicate).withColumn("run", arrival_month()), also_by=["run"]
    )


def merge_run_totals(run_totals: DataFrame) -> DataFrame:
    """Sum `aggregate_by_run` output per shop and day, recording the first and last contributing run."""
    by_day = run_totals.groupBy("shop_id", "sale_date")
    return by_day.agg(
        *sum_columns("lines", *CENTS_COLUMNS),
        F.min("run").alias("first_run"),
        F.max("run").alias("last_run"),
    )


def compute_rollup(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Roll up turnover to shop, company and network level, both monthly and overall (null `month`)."""
    monthly_totals = (
        valid.filter(is_dated())
        .groupBy("shop_id", month_of("sale_date").alias("month"))
        .agg(*sum_columns(*CENTS_COLUMNS))
    )
    levels = [["company", "shop_id"], ["company"], []]
    level = F.when(F.grouping("company") == 1, "network").when(
        F.grouping("shop_id") == 1, "company"
    )
    totals = (
        attribute_to_companies(monthly_totals, shops, CENTS_COLUMNS)
        .withColumn("shop", F.col("shop_id"))
        .groupingSets(
            [*levels, *([*keys, "month"] for keys in levels)],
            "company",
            "shop_id",
            "month",
        )
        .agg(
            level.otherwise("shop").alias("level"),
            F.count_distinct("shop").alias("shops"),
            *sum_columns(*CENTS_COLUMNS),
        )
    )
    return convert_cents_to_currency(
        totals.select("level", "company", "shop_id", "month", "shops", *CENTS_COLUMNS)
    )


def compute_vat_by_rate(valid: DataFrame) -> DataFrame:
    """Compute net, gross and VAT (gross minus net) per shop, month and VAT rate, from lines that have both totals."""
    complete_lines = valid.filter(
        is_dated() & F.col("gross_cents").isNotNull() & F.col("net_cents").isNotNull()
    )
    totals = complete_lines.groupBy(
        "shop_id", month_of("sale_date").alias("month"), "vat_rate"
    ).agg(F.count("*").alias("lines"), *sum_columns("net_cents", "gross_cents"))
    return convert_cents_to_currency(
        totals.withColumn("vat_cents", F.col("gross_cents") - F.col("net_cents"))
    )


def compute_rolling_sales(valid: DataFrame) -> DataFrame:
    """Compute daily net sales per shop with trailing 7-day, month-to-date and same-day-last-week totals."""
    day_number = F.unix_date("sale_date")
    shop_window = Window.partitionBy("shop_id").orderBy(day_number)
    week_window = shop_window.rangeBetween(-6, 0)
    month_to_date_window = Window.partitionBy("shop_id", month_of("sale_date")).orderBy(
        day_number
    )
    net_sum = F.sum("net_cents")
    return shop_days(valid).select(
        "shop_id",
        "sale_date",
        from_cents("net_cents").alias("net_total"),
        from_cents(net_sum.over(week_window)).alias("net_7d"),
        F.count("*").over(week_window).cast("int").alias("days_7d"),
        from_cents(net_sum.over(month_to_date_window)).alias("net_month_to_date"),
        from_cents(net_sum.over(shop_window.rangeBetween(-7, -7))).alias(
            "net_week_before"
        ),
    )


def find_outlier_days(
    valid: DataFrame, min_days: int = 14, mad_threshold: float = 5
) -> DataFrame:
    """Find days whose net sales are more than `mad_threshold` median absolute deviations from the shop's median.

    In cents, the medians are multiples of 0.25, so the comparison is exact.
    """
    shop_window = Window.partitionBy("shop_id")
    abs_deviation = F.abs(F.col("net_cents") - F.col("median"))
    return (
        shop_days(valid)
        .withColumns(
            {
                "days": F.count("*").over(shop_window),
                "median": F.median("net_cents").over(shop_window),
            }
        )
        .withColumn("mad", F.median(abs_deviation).over(shop_window))
        .filter(
            (F.col("days") >= min_days)
            & (F.col("mad") > 0)
            & (abs_deviation > mad_threshold * F.col("mad"))
        )
        .select(
            "shop_id",
            "sale_date",
            from_cents("net_cents").alias("net_total"),
            from_cents("median").alias("median_net"),
            from_cents("mad").alias("mad_net"),
            F.when(F.col("net_cents") > F.col("median"), "high")
            .otherwise("low")
            .alias("direction"),
        )
    )


def compute_like_for_like(
    valid: DataFrame, shops: DataFrame, min_days: int = 15
) -> DataFrame:
    """Compare each company's daily net sales month over month, for shops with at least `min_days` in both months."""
    shop_window = Window.partitionBy("shop_id").orderBy("month")
    comparable = (
        shop_days(valid)
        .groupBy("shop_id", month_of("sale_date").alias("month"))
        .agg(F.sum("net_cents").alias("net_cents"), F.count("*").alias("shop_days"))
        .filter(F.col("shop_days") >= min_days)
        .withColumns(
            {
                "previous_month": F.lag("month").over(shop_window),
                "previous_cents": F.lag("net_cents").over(shop_window),
                "previous_days": F.lag("shop_days").over(shop_window),
            }
        )
        .filter(F.col("previous_month") == F.add_months("month", -1))
    )
    growth = F.try_divide(
        F.col("net_total") / F.col("shop_days"),
        F.col("previous_net") / F.col("previous_days"),
    )
    return (
        attribute_to_companies(comparable, shops, ["net_cents", "previous_cents"])
        .groupBy("company", "month")
        .agg(
            F.count("*").alias("shops"),
            from_cents(F.sum("net_cents")).alias("net_total"),
            from_cents(F.sum("previous_cents")).alias("previous_net"),
            *sum_columns("shop_days", "previous_days"),
        )
        .withColumn("growth_index", growth)
    )


def compute_productivity_by_format(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute daily net sales per shop, square metre, till and employee for each company and format."""

    def compute_net_per_unit(resource_col: str) -> Column:
        has_resource = F.col(resource_col) > 0
        net = from_cents(F.sum(F.when(has_resource, F.col("net_cents"))))
        return net / F.sum(F.when(has_resource, F.col(resource_col) * F.col("days")))

    totals = (
        shop_days(valid)
        .groupBy("shop_id")
        .agg(F.count("*").alias("days"), *sum_columns("net_cents"))
    )
    classified_shops = shops.filter(
        F.col("company").isNotNull() & F.col("shop_format").isNotNull()
    )
    return (
        skew_join(classified_shops, totals, ["shop_id"])
        .groupBy("company", "shop_format")
        .agg(
            F.sum("days").alias("shop_days"),
            from_cents(F.sum("net_cents")).alias("net_total"),
            (from_cents(F.sum("net_cents")) / F.sum("days")).alias("net_per_day"),
            compute_net_per_unit("sales_area").alias("net_per_area"),
            compute_net_per_unit("tills").alias("net_per_till"),
            compute_net_per_unit("employees").alias("net_per_employee"),
        )
    )


def reconcile_turnover(
    sales: DataFrame, shops: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Reconcile 'received' lines to 'reported' turnover, step by step, for each month of sale.

    Each step has signed `lines` and `net_total`, and the last step is the sum of all earlier steps. An excluded
    line is deducted in the first step that applies to it. Undated lines have a null month.
    """
    is_reportable = ~F.col("anomalous") & F.col("month").isNotNull()
    listings = F.zeroifnull("listings")
    step_weights = {
        "received": F.lit(1),
        "anomalies": F.when(F.col("anomalous"), -1),
        "undated": F.when(~F.col("anomalous") & F.isnull("month"), -1),
        "no_company": F.when(is_reportable & (listings == 0), -1),
        "repeated_in_registry": F.when(is_reportable & (listings > 1), listings - 1),
        "reported": F.when(is_reportable, listings),
    }
    steps = F.array(
        *(
            F.struct(F.lit(step).alias("step"), weight.alias("times"))
            for step, weight in step_weights.items()
        )
    )
    anomalous = is_anomaly(threshold)
    net = line_total("net")
    valid_cents = sum_or_zero(to_cents(F.when(~anomalous, net))).cast("decimal(38, 0)")
    total_cents = valid_cents + sum_or_zero(to_decimal_cents(F.when(anomalous, net)))
    by_shop = sales.groupBy(
        "shop_id", month_of("sale_date").alias("month"), anomalous.alias("anomalous")
    ).agg(F.count("*").alias("lines"), total_cents.alias("net_cents"))
    return convert_cents_to_currency(
        skew_join(
            by_shop,
            count_company_listings(shops)
            .groupBy("shop_id")
            .agg(*sum_columns("listings")),
            ["shop_id"],
            "left",
        )
        .select(
            "month", "lines", "net_cents", F.posexplode(steps).alias("index", "entry")
        )
        .groupBy("month", (F.col("index") + 1).alias("position"), "entry.step")
        .agg(
            *(
                sum_or_zero(F.col(name) * F.col("entry.times")).alias(name)
                for name in ("lines", "net_cents")
            )
        )
    )
