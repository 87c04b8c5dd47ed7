"""Report definitions: the audiences, sort order and column headers of each report."""

from tillbook.sinks import labels
from tillbook.sinks.output import Audience, Report

_HEADQUARTERS_AND_COMPANIES = [Audience.HEADQUARTERS, Audience.COMPANIES]
_PROMOTION_ORDER = ["valid_from", "promo_ean", "sale_date"]

REGISTRY = Report(
    "registry",
    [Audience.COMPANIES, Audience.HEADQUARTERS_BY_COMPANY],
    ["shop_id"],
    labels.REGISTRY,
)
EXPANSION = Report(
    "expansion", _HEADQUARTERS_AND_COMPANIES, ["company", "year"], labels.EXPANSION
)
ACTIVE_SHOPS = Report(
    "active_shops", [Audience.HEADQUARTERS], ["shop_id"], labels.REGISTRY
)
ACTIVE_COUNTS = Report(
    "active_counts", [Audience.HEADQUARTERS], ["position"], labels.ACTIVE_COUNTS
)
FORMAT_MIX = Report(
    "format_mix",
    _HEADQUARTERS_AND_COMPANIES,
    ["company", "position"],
    labels.FORMAT_MIX,
)

SALES_LINES = Report(
    "sales_lines", [Audience.SHOPS], ["sale_date"], labels.SALES_LINES, section="status"
)
TURNOVER = Report(
    "turnover",
    _HEADQUARTERS_AND_COMPANIES,
    ["company", "shop_id", "sale_date"],
    labels.TURNOVER,
    company_labels=labels.COMPANY_TURNOVER,
)
COMPLETENESS = Report("completeness", [Audience.HEADQUARTERS], ["shop_id", "sale_date"])
COMPLETENESS_BY_DATE = Report(
    "completeness_by_date", [Audience.HEADQUARTERS], ["shop_id"]
)
RANKINGS = Report(
    "rankings", [Audience.COMPANIES], ["rank"], labels.RANKINGS, section="side"
)
PRODUCT_SALES = Report("product_sales", [Audience.COMPANIES], ["month", "product"])

PROMO_COVERAGE = Report(
    "promo_coverage",
    [Audience.COMPANIES_BY_SHOP],
    _PROMOTION_ORDER,
    labels.PROMO_COVERAGE,
)
PROMO_COVERAGE_EXPORT = Report(
    "promo_coverage_export",
    [Audience.COMPANIES_BY_SHOP],
    _PROMOTION_ORDER,
    labels.PROMO_COVERAGE,
    addressee="report_shop_id",
)
PROMO_COMPLIANCE = Report(
    "promo_compliance",
    [Audience.COMPANIES],
    ["shop_id", "valid_from", "promo_ean"],
    spread_by=["shop_id"],
)

PACK_MANIFEST = Report("manifest", [Audience.COMPANIES], ["report"])
