"""Apply sales corrections. A shop corrects an error by resending the full day of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import DataQualityError
from tillbook.functions.money import from_cents
from tillbook.operators.lines import ANOMALY_THRESHOLD, is_dated, valid_lines
from tillbook.operators.quality import find_duplicate_files
from tillbook.operators.turnover import shop_days
from tillbook.plans.joins import skew_join
from tillbook.plans.workspace import write_scratch_table

SHOP_DAY_KEY = ["shop_id", "sale_date"]
_DELIVERY_KEY = ["received_at", "source_file"]


def find_new_lines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` lines that are not in `stored`, preserving duplicates.

    Deliveries are compared by row count and checksum, so only modified ones need a row-level comparison.
    Raises `DataQualityError` if an incoming delivery is missing a previously stored line.
    """

    def summarize_deliveries(lines: DataFrame, alias: str) -> DataFrame:
        checksum = F.sum(F.xxhash64(*incoming.columns).cast("decimal(20, 0)"))
        return lines.groupBy(*_DELIVERY_KEY).agg(
            F.struct(F.count("*").alias("lines"), checksum.alias("sum")).alias(alias)
        )

    def filter_by_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
        return skew_join(lines, deliveries, _DELIVERY_KEY, "left_semi").select(
            *incoming.columns
        )

    compared = summarize_deliveries(incoming, "now").join(
        summarize_deliveries(stored, "before"), _DELIVERY_KEY, "left"
    )
    changed = write_scratch_table(
        compared.filter(~F.equal_null("now", "before")), "deliveries"
    )
    new = changed.filter(F.isnull("before"))
    modified = changed.filter(F.isnotnull("before"))
    if modified.isEmpty():
        return filter_by_deliveries(incoming, new)
    if (
        missing_line := filter_by_deliveries(stored, modified)
        .exceptAll(filter_by_deliveries(incoming, modified))
        .first()
    ):
        raise DataQualityError(
            f"{missing_line.source_file} no longer has a line that was stored; send a correction instead"
        )
    return filter_by_deliveries(incoming, new).union(
        filter_by_deliveries(incoming, modified).exceptAll(
            filter_by_deliveries(stored, modified)
        )
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the lines of each shop-day's most recently received correction, breaking ties by greatest file name."""
    latest_deliveries = (
        corrections.filter(is_dated())
        .select(*SHOP_DAY_KEY, *_DELIVERY_KEY)
        .distinct()
        .groupBy(*SHOP_DAY_KEY)
        .agg(F.max(F.struct(*_DELIVERY_KEY)).alias("last"))
        .select(*SHOP_DAY_KEY, "last.*")
    )
    return skew_join(
        corrections, latest_deliveries, [*SHOP_DAY_KEY, *_DELIVERY_KEY], "left_semi"
    ).select(*corrections.columns)


def replace_shop_days(stored: DataFrame, replacements: DataFrame) -> DataFrame:
    """Upsert `replacements` into `stored`, replacing all rows of each matching shop-day."""
    unchanged = skew_join(
        stored, replacements.select(*SHOP_DAY_KEY).distinct(), SHOP_DAY_KEY, "left_anti"
    )
    return replacements.unionByName(unchanged)


def aggregate_gross_and_net(
    sales: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Sum `gross_cents` and `net_cents` over the valid lines of each shop-day that has any."""
    return shop_days(valid_lines(sales, threshold)).select(
        *SHOP_DAY_KEY, "gross_cents", "net_cents"
    )


def compute_restated_days(
    corrections: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Recompute gross and net totals for each corrected shop-day; null if its correction has no valid lines."""
    corrected_days = corrections.filter(is_dated()).select(*SHOP_DAY_KEY).distinct()
    return corrected_days.join(
        aggregate_gross_and_net(get_latest_corrections(corrections), threshold),
        SHOP_DAY_KEY,
        "left",
    )


def build_restatement_log(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the old and new totals of each changed shop-day, labeled 'inserted', 'updated' or 'deleted'."""
    old = stored.withColumnsRenamed(
        {"gross_cents": "old_gross", "net_cents": "old_net"}
    )
    new = restated.withColumnsRenamed(
        {"gross_cents": "new_gross", "net_cents": "new_net"}
    )
    is_unchanged = F.equal_null("old_gross", "new_gross") & F.equal_null(
        "old_net", "new_net"
    )
    change_type = (
        F.when(F.isnull("old_net"), "inserted")
        .when(F.isnull("new_net"), "deleted")
        .otherwise("updated")
    )
    amount_cols = [
        from_cents(name).alias(name)
        for name in ("old_gross", "new_gross", "old_net", "new_net")
    ]
    return (
        new.join(old, SHOP_DAY_KEY, "left")
        .filter(~is_unchanged)
        .select(*SHOP_DAY_KEY, change_type.alias("change"), *amount_cols)
    )


def apply_restatements(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Upsert the restated daily totals and drop shop-days whose net total is null."""
    return replace_shop_days(original, restated).filter(F.col("net_cents").isNotNull())


def deduplicate_and_correct_lines(
    sales: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Drop lines from files that duplicate an earlier file, then apply the latest corrections."""
    deduplicated = skew_join(
        sales,
        write_scratch_table(
            find_duplicate_files(sales).select("source_file"), "copies"
        ),
        ["source_file"],
        "left_anti",
    )
    return replace_shop_days(
        deduplicated,
        write_scratch_table(get_latest_corrections(corrections), "corrections"),
    )
