"""Shop registry history. Edits are ordered by `changed_at`, then `change_id`, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents
from tillbook.operators.registry import filter_unique_shops
from tillbook.operators.turnover import shop_days
from tillbook.plans.joins import skew_join
from tillbook.plans.windows import SlicedWindow
from tillbook.plans.workspace import materialize
from tillbook.schemas import SHOP_SCHEMA

TRACKED_COLUMNS = ["company", "shop_format", "promo_standard"]


def _latest_value(value: Column) -> Column:
    return F.max_by(value, F.struct("changed_at", "change_id"))


def _null_if_removed(col_name: str) -> Column:
    return F.when(~F.col("removed"), F.col(col_name)).alias(col_name)


def get_latest_edits(updates: DataFrame) -> DataFrame:
    """Return the latest edit for each shop."""
    return (
        updates.groupBy("shop_id")
        .agg(_latest_value(F.struct("*")).alias("edit"))
        .select("edit.*")
    )


def apply_edits(rows: DataFrame) -> DataFrame:
    """Merge edits into a registry. `rows` holds both in the edit schema; see `to_editable_registry`.

    Only the latest edit of each edited shop is kept, with removals retained as tombstones. This prevents
    a late-arriving older edit from overwriting newer data or restoring a removed shop.
    """
    snapshot = rows.filter(F.isnull("change_id"))
    edits = rows.filter(F.isnotnull("change_id"))
    unchanged = skew_join(
        snapshot, edits.select("shop_id").distinct(), ["shop_id"], "left_anti"
    )
    return get_latest_edits(edits).unionByName(unchanged)


def to_editable_registry(shops: DataFrame) -> DataFrame:
    """Convert a registry snapshot to the edit schema expected by `apply_edits`."""
    return shops.select(
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(False).alias("removed"),
        *SHOP_SCHEMA.names,
    )


def get_current_shops(registry: DataFrame) -> DataFrame:
    """Drop removed shops and edit metadata from the output of `apply_edits`."""
    return registry.filter(~F.col("removed")).select(*SHOP_SCHEMA.names)


def build_shop_versions(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each shop's company, format and promotion standard.

    A shop listed exactly once in the snapshot starts in that state, with a null `valid_from`. Other shops have
    no version until their first edit, and no shop has a version while removed. `valid_to` is exclusive.
    """
    tracked_cols = [_null_if_removed(name) for name in TRACKED_COLUMNS]
    states = (
        to_editable_registry(filter_unique_shops(shops))
        .unionByName(updates)
        .groupBy("shop_id", F.col("changed_at").alias("valid_from"))
        .agg(
            F.max_by(
                F.struct("removed", *tracked_cols), F.zeroifnull("change_id")
            ).alias("state")
        )
    )
    shop_window = SlicedWindow(["shop_id"], ["valid_from"])
    state_changes = materialize(
        shop_window.with_previous(shop_window.slice(states), "before", F.col("state"))
        .filter(~F.equal_null("state", "before"))
        .drop("before")
    )
    versioned = shop_window.running_sums(
        state_changes, version=(~F.col("state.removed")).cast("int")
    )
    return (
        shop_window.with_next(versioned, "next", F.struct("valid_from"))
        .filter(~F.col("state.removed"))
        .select(
            "shop_id",
            F.col("version").cast("int"),
            *(f"state.{name}" for name in TRACKED_COLUMNS),
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
        )
    )


def compute_turnover_by_as_of_owner(
    valid_lines: DataFrame, shops: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row of net sales per shop-day, attributed to the shop's company as of the end of that day.

    The as-of join unions sales days and edit days into one timeline per shop, with at most two rows
    per day, and forward-fills the owner.
    """
    initial_owners = shops.groupBy("shop_id").agg(
        F.struct(F.max("company").alias("company")).alias("owner")
    )
    owner_updates = updates.groupBy(
        "shop_id", F.col("changed_at").cast("date").alias("sale_date")
    ).agg(_latest_value(F.struct(_null_if_removed("company"))).alias("owner"))
    timeline = (
        shop_days(valid_lines)
        .unionByName(owner_updates, allowMissingColumns=True)
        .unionByName(initial_owners, allowMissingColumns=True)
    )
    forward_fill_window = (
        Window.partitionBy("shop_id")
        .orderBy(F.asc_nulls_first("sale_date"), F.col("owner").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "owner", F.last("owner", ignorenulls=True).over(forward_fill_window)
        )
        .filter(F.col("net_cents").isNotNull())
        .select(
            "shop_id",
            "sale_date",
            "owner.company",
            from_cents("net_cents").alias("net_total"),
        )
    )
