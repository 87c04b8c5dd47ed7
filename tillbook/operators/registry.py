"""Shop registry filtering, validation and shop-to-company attribution."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import DuplicateShopIdError
from tillbook.plans.joins import skew_join

log = logging.getLogger(__name__)


def filter_clean_shops(shops: DataFrame) -> DataFrame:
    """Return rows with a non-null join date, company and format. Network reports include only these rows."""
    return shops.filter(
        F.col("joined_on").isNotNull()
        & F.col("company").isNotNull()
        & F.col("shop_format").isNotNull()
    )


def is_active() -> Column:
    """Return whether a clean row is active, meaning it has no leave date, regardless of the current date."""
    return F.col("left_on").isNull()


def filter_active_shops(shops: DataFrame) -> DataFrame:
    """Return the clean rows for shops that are still in the network."""
    return filter_clean_shops(shops).filter(is_active())


def with_membership_calendar(shops: DataFrame) -> DataFrame:
    """Add the year and month in which each shop joined and left."""
    return shops.withColumns(
        {
            "joined_year": F.year("joined_on"),
            "joined_month": F.month("joined_on"),
            "left_year": F.year("left_on"),
            "left_month": F.month("left_on"),
        }
    )


def find_duplicate_ids(shops: DataFrame) -> DataFrame:
    """Return each duplicate `shop_id` with its row count as `listings`."""
    return (
        shops.filter(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
    )


def check_duplicate_ids(duplicates: DataFrame, strict: bool) -> None:
    """Log a warning if `find_duplicate_ids` returned any rows, or raise `DuplicateShopIdError` in strict mode."""
    example = duplicates.first()
    if example is None:
        return
    message = f"The registry repeats shop ids, such as {example.shop_id}; each row counts the shop's sales"
    if strict:
        raise DuplicateShopIdError(message)
    log.warning(message)


def filter_unique_shops(shops: DataFrame) -> DataFrame:
    """Return rows whose `shop_id` is non-null and occurs exactly once."""
    return skew_join(
        shops.filter(F.col("shop_id").isNotNull()),
        find_duplicate_ids(shops),
        ["shop_id"],
        "left_anti",
    )


def find_registry_issues(shops: DataFrame) -> DataFrame:
    """Return one row per registry row and failed validation check."""
    checks = {
        "missing_id": F.col("shop_id").isNull(),
        "missing_company": F.col("company").isNull(),
        "missing_format": F.col("shop_format").isNull(),
        "missing_join_date": F.col("joined_on").isNull(),
        "left_before_joined": F.col("left_on") < F.col("joined_on"),
        "repeated_id": F.col("listings").isNotNull(),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return skew_join(shops, find_duplicate_ids(shops), ["shop_id"], "left").select(
        F.explode(issues).alias("issue"),
        "shop_id",
        "shop_name",
        "company",
        "shop_format",
        "joined_on",
        "left_on",
    )


def count_company_listings(shops: DataFrame) -> DataFrame:
    """Count registry rows per `shop_id` and `company` as `listings`.

    This is not limited to clean rows: a shop without a format still contributes to its company's turnover.
    """
    return (
        shops.filter(F.col("shop_id").isNotNull() & F.col("company").isNotNull())
        .groupBy("shop_id", "company")
        .agg(F.count("*").alias("listings"))
    )


def attribute_to_companies(
    by_shop: DataFrame, shops: DataFrame, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `company` to per-shop aggregates, dropping shops without one.

    A line counts once for each registry row of its shop. Multiplying `sum_cols` by that row count is
    equivalent to a line-level join, but only the aggregated rows need to be joined.
    """
    attributed = skew_join(by_shop, count_company_listings(shops), ["shop_id"])
    scaled = attributed.withColumns(
        {name: F.col(name) * F.col("listings") for name in sum_cols}
    )
    return scaled.select("company", *by_shop.columns)


def attach_company(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Prepend `company` (null for unknown shops), emitting each line once per matching registry row."""
    companies = shops.select("shop_id", "company")
    return skew_join(lines, companies, ["shop_id"], "left").select(
        "company", *lines.columns
    )
