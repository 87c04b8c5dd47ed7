"""Report packs: one directory per regional company, so its reports can be delivered or secured as a unit."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, to_decimal_cents
from tillbook.operators import lines, network, promotions, rankings, registry, turnover
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.operators.rankings import DEFAULT_TOP_K
from tillbook.plans.repeats import expand_repeats
from tillbook.plans.workspace import materialize, run_concurrently
from tillbook.session import tuned_for_small_files
from tillbook.sinks import reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_promotions, read_sales, read_shops

# Price compliance tolerance, so that the packs do not flag rounded prices as violations.
PACK_TOLERANCE_CENTS = 10


def company_report_packs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
    tolerance_cents: int = PACK_TOLERANCE_CENTS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write one directory per company with its eight reports, including franchisee sales lines, and a manifest.

    Returns the manifests: row counts and control totals per company and report, read back from the pack. The
    manifest is written last, so its presence marks a pack as complete.
    """
    output = Output.at(spark, output_dir, file_format)
    shops, sales, promos = (
        read(spark, tables_dir) for read in (read_shops, read_sales, read_promotions)
    )
    valid_sales = lines.valid_lines(sales, threshold)
    shop_days = materialize(turnover.shop_days(valid_sales))
    promo_summary = promotions.build_sales_summary(valid_sales, promos)
    compliance = promotions.price_compliance(
        valid_sales, shops, promos, tolerance_cents, summary=promo_summary
    )
    coverage = promotions.coverage(
        valid_sales, shops, promos, summary=promo_summary, counted=True
    )
    pack_reports = {
        "report_registry": (reports.REGISTRY, registry.filter_clean_shops(shops)),
        "report_sales_lines": (
            reports.SALES_LINES,
            lines.build_line_report(sales, shops, threshold),
        ),
        "report_promo_coverage": (reports.PROMO_COVERAGE, coverage),
        "promo_price_compliance": (reports.PROMO_COMPLIANCE, compliance),
        "report_turnover": (
            reports.TURNOVER,
            turnover.compute_daily_turnover(shop_days, shops),
        ),
        "report_rankings": (
            reports.RANKINGS,
            rankings.rank_top_and_bottom_shops(shop_days, shops, list_length),
        ),
        "report_expansion": (
            reports.EXPANSION,
            network.compute_expansion_by_year(shops),
        ),
        "report_format_mix": (reports.FORMAT_MIX, network.format_mix(shops)),
    }
    first_report, *remaining_reports = pack_reports.values()
    with tuned_for_small_files(spark):
        output.start_packs(*first_report)
        run_concurrently(
            spark,
            *(partial(output.add_to_packs, *entry) for entry in remaining_reports),
        )

    control_totals = (
        _compute_control_totals(
            name,
            output.read_packed(
                report,
                expand_repeats(df).schema,
                only={"company", "net_total", "lines_above"},
            ),
        )
        for name, (report, df) in pack_reports.items()
    )
    expected_reports = (
        shops.select("company")
        .dropna()
        .distinct()
        .withColumn("report", F.explode(F.lit(list(pack_reports))))
    )
    manifest = expected_reports.join(
        reduce(DataFrame.union, control_totals), ["company", "report"], "left"
    ).fillna({"row_count": 0})
    output.add_to_packs(reports.PACK_MANIFEST, manifest)
    return output.read_packed(reports.PACK_MANIFEST, manifest.schema)


def _compute_control_totals(report_name: str, df: DataFrame) -> DataFrame:
    def col_or_null(column: str, data_type: str) -> Column:
        return F.col(column) if column in df.columns else F.lit(None).cast(data_type)

    return df.groupBy("company").agg(
        F.lit(report_name).alias("report"),
        F.count("*").alias("row_count"),
        from_cents(F.sum(to_decimal_cents(col_or_null("net_total", "double")))).alias(
            "net_total"
        ),
        F.sum(col_or_null("lines_above", "long")).alias("lines_above"),
    )
