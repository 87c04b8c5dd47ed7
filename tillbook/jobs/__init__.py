"""Batch jobs. Each takes a SparkSession and an input folder, writes any outputs, and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""

from tillbook.jobs.completeness import (
    calendar_completeness,
    completeness_matrix,
    completeness_pivot,
    report_completeness,
    reporting_gaps,
)
from tillbook.jobs.full_run import run_all_reports, run_reports
from tillbook.jobs.ingest import (
    import_tables,
    load_promotions,
    load_sales_files,
    load_shop_registry,
    quarantine_summary,
    sales_file_audit,
    turnover_from_files,
)
from tillbook.jobs.insights import (
    estimate_missing_turnover,
    learned_line_anomalies,
    mirrored_feed_groups,
    predict_shop_format,
    promo_incremental_effect,
    shop_departure_risk,
    shop_segments,
    similar_shops,
    turnover_forecast,
)
from tillbook.jobs.network import (
    active_in_month,
    network_size_by_month,
    report_active_counts,
    report_active_shops,
    report_expansion,
    report_format_mix,
    report_registry,
    shop_calendar,
    shop_survival,
)
from tillbook.jobs.packs import company_report_packs
from tillbook.jobs.products import (
    approx_frequent_products,
    approx_price_quantiles,
    approx_product_reach,
    assortment_gaps,
    below_cost_sales,
    price_changes,
    price_elasticity,
    price_inflation,
    probable_stockouts,
    product_abc,
    product_sales,
    shop_price_index,
    top_products,
)
from tillbook.jobs.promotions import (
    promo_conflicts,
    promo_coverage_export,
    promo_discount_depth,
    promo_price_compliance,
    promo_price_overruns,
    promo_shop_scorecard,
    promo_uplift,
    promo_window_sales,
    report_promo_coverage,
)
from tillbook.jobs.quality import (
    anomaly_summary,
    barcode_audit,
    delivery_lateness,
    duplicate_deliveries,
    price_outliers,
    registry_audit,
    sales_anomalies,
    sales_outside_membership,
    sales_quality_profile,
    turnover_outliers,
)
from tillbook.jobs.sales import (
    format_productivity,
    like_for_like_growth,
    monthly_rankings,
    ranking_moves,
    report_rankings,
    report_sales_lines,
    report_turnover,
    rolling_turnover,
    shop_net_sales,
    turnover_reconciliation,
    turnover_rollup,
    vat_summary,
)
from tillbook.jobs.updates import (
    incremental_turnover,
    merge_resent_sales,
    registry_history,
    registry_upsert,
    settled_turnover,
    turnover_as_of_company,
    turnover_restatements,
)

__all__ = [
    "active_in_month",
    "anomaly_summary",
    "approx_frequent_products",
    "approx_price_quantiles",
    "approx_product_reach",
    "assortment_gaps",
    "barcode_audit",
    "below_cost_sales",
    "calendar_completeness",
    "company_report_packs",
    "completeness_matrix",
    "completeness_pivot",
    "delivery_lateness",
    "duplicate_deliveries",
    "estimate_missing_turnover",
    "format_productivity",
    "import_tables",
    "incremental_turnover",
    "learned_line_anomalies",
    "like_for_like_growth",
    "load_promotions",
    "load_sales_files",
    "load_shop_registry",
    "merge_resent_sales",
    "mirrored_feed_groups",
    "monthly_rankings",
    "network_size_by_month",
    "predict_shop_format",
    "price_changes",
    "price_elasticity",
    "price_inflation",
    "price_outliers",
    "probable_stockouts",
    "product_abc",
    "product_sales",
    "promo_conflicts",
    "promo_coverage_export",
    "promo_discount_depth",
    "promo_incremental_effect",
    "promo_price_compliance",
    "promo_price_overruns",
    "promo_shop_scorecard",
    "promo_uplift",
    "promo_window_sales",
    "quarantine_summary",
    "ranking_moves",
    "registry_audit",
    "registry_history",
    "registry_upsert",
    "report_active_counts",
    "report_active_shops",
    "report_completeness",
    "report_expansion",
    "report_format_mix",
    "report_promo_coverage",
    "report_rankings",
    "report_registry",
    "report_sales_lines",
    "report_turnover",
    "reporting_gaps",
    "rolling_turnover",
    "run_all_reports",
    "run_reports",
    "sales_anomalies",
    "sales_file_audit",
    "sales_outside_membership",
    "sales_quality_profile",
    "settled_turnover",
    "shop_calendar",
    "shop_departure_risk",
    "shop_net_sales",
    "shop_price_index",
    "shop_segments",
    "shop_survival",
    "similar_shops",
    "top_products",
    "turnover_as_of_company",
    "turnover_forecast",
    "turnover_from_files",
    "turnover_outliers",
    "turnover_reconciliation",
    "turnover_restatements",
    "turnover_rollup",
    "vat_summary",
]
