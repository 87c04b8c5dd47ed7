"""Detect shops that stop sending data. A session (or spell) spans uninterrupted deliveries from `first` to `last`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

SILENCE_HOURS = 240

SESSION_SCHEMA = (
    StructType()
    .add("shop_id", LongType())
    .add("first", TimestampNTZType())
    .add("last", TimestampNTZType())
)
ALERT_SCHEMA = (
    StructType()
    .add("shop_id", LongType())
    .add("last_heard", TimestampNTZType())
    .add("resumed_at", TimestampNTZType())
    .add("withdrawn", BooleanType())
)


def is_overdue(now: Column, hours: int, last_arrival_col: str = "last") -> Column:
    """Return whether more than `hours` have elapsed since a session's last arrival."""
    return F.col(last_arrival_col) + F.make_dt_interval(hours=F.lit(hours)) < now


def sessionize_deliveries(sales: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Group each shop's arrivals into sessions with gaps of at most `hours`.

    Arrivals in the same `hours`-long bucket always share a session, so even a busy shop reduces to a few rows per task.
    """
    time_bucket = F.floor(
        (F.unix_date(F.col("received_at").cast("date")) * 24 + F.hour("received_at"))
        / hours
    )
    partial_sessions = sales.groupBy("shop_id", time_bucket).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return join_spells(partial_sessions, hours)


def join_spells(spells: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Merge each shop's sessions that overlap or are at most `hours` apart."""
    shop_window = Window.partitionBy("shop_id").orderBy("first", "last")
    return (
        spells.withColumn(
            "before",
            F.max("last").over(shop_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "spell",
            F.count_if(is_overdue(F.col("first"), hours, "before")).over(shop_window),
        )
        .groupBy("shop_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("spell")
    )


def build_alerts(
    spells: DataFrame, now: Column, hours: int = SILENCE_HOURS
) -> DataFrame:
    """Build alerts for gaps between sessions and for ongoing gaps overdue at `now`, which have a null `resumed_at`."""
    resumed_at = F.lead("first").over(Window.partitionBy("shop_id").orderBy("first"))
    gaps = spells.select(
        "shop_id", F.col("last").alias("last_heard"), resumed_at.alias("resumed_at")
    )
    return gaps.filter(
        F.col("resumed_at").isNotNull() | is_overdue(now, hours, "last_heard")
    )


def diff_alerts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the `ALERT_SCHEMA` change records needed to update the `stored` alerts to match `expected`."""
    old = stored.filter(~F.col("withdrawn")).select(
        "shop_id", "last_heard", F.struct("resumed_at").alias("old")
    )
    new = expected.select("shop_id", "last_heard", F.struct("resumed_at").alias("new"))
    changed = new.join(old, ["shop_id", "last_heard"], "full").filter(
        ~F.equal_null("old", "new")
    )
    return changed.select(
        "shop_id", "last_heard", "new.resumed_at", F.isnull("new").alias("withdrawn")
    )
