"""Jobs that keep stored tables up to date. Each is safe to rerun or restart on the same output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import corrections, history, turnover
from tillbook.operators.corrections import SHOP_DAY_KEY
from tillbook.operators.lines import ANOMALY_THRESHOLD, is_dated, valid_lines
from tillbook.plans.workspace import materialize, write_scratch_table
from tillbook.sinks.output import Output
from tillbook.sinks.stored_table import make_upsert_merge
from tillbook.sources.tables import (
    read_resent_sales,
    read_sales,
    read_shop_updates,
    read_shops,
)


def _append_new_lines(output: Output, table_name: str, lines: DataFrame) -> DataFrame:
    """Append the delivered lines not yet in a stored table, and return the full table."""
    table = output.stored_table(table_name, schemas.DELIVERED_LINE_SCHEMA)
    new_lines = (
        corrections.find_new_lines(table.read(), lines) if table.updates() else lines
    )
    if not new_lines.isEmpty():
        table.update(new_lines)
    return table.read()


def _upsert_shop_day_totals(
    output: Output, table_name: str, totals: DataFrame
) -> DataFrame:
    """Upsert new or changed shop-day totals into a stored table, and return the full table."""
    table = output.stored_table(
        table_name, totals.schema, make_upsert_merge(*SHOP_DAY_KEY)
    )
    changed_totals = materialize(
        totals.subtract(table.read()) if table.updates() else totals
    )
    if not changed_totals.isEmpty():
        table.update(changed_totals)
    return table.read()


def merge_resent_sales(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected deliveries into the stored sales lines, replacing whole shop-days.

    Storage is append-only: each run adds only new originals and corrections. Corrections are merged on
    read, so they also replace an original that arrives after them.
    """
    output = Output.at(spark, output_dir)
    resent_sales = read_resent_sales(spark, tables_dir)
    output.quarantine(
        "resent_sales",
        resent_sales.filter(~is_dated()).withColumn(
            "reason", F.lit("missing_sale_date")
        ),
    )
    original_lines = _append_new_lines(
        output, "merged_sales/originals", read_sales(spark, tables_dir)
    )
    corrected_lines = _append_new_lines(
        output, "merged_sales/corrections", resent_sales.filter(is_dated())
    )
    return corrections.replace_shop_days(
        original_lines,
        write_scratch_table(
            corrections.get_latest_corrections(corrected_lines), "corrections"
        ),
    )


def turnover_restatements(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Apply corrected deliveries to stored daily turnover, and return the full restatement log.

    Each run upserts the original and restated totals that are new or changed. The log is derived from those two
    tables, so a rerun reproduces it. Use `read_restated_turnover` to read the current totals.
    """
    output = Output.at(spark, output_dir)
    original_totals = corrections.aggregate_gross_and_net(
        read_sales(spark, tables_dir), threshold
    )
    restated_totals = corrections.compute_restated_days(
        read_resent_sales(spark, tables_dir), threshold
    )
    restatement_log = corrections.build_restatement_log(
        _upsert_shop_day_totals(output, "restated_turnover/original", original_totals),
        _upsert_shop_day_totals(output, "restated_turnover/restated", restated_totals),
    )
    return output.write_table("restatement_log", restatement_log)


def read_restated_turnover(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each shop-day's current `gross_cents` and `net_cents`, as stored by `turnover_restatements`."""
    output = Output.at(spark, output_dir)
    upsert_merge = make_upsert_merge(*SHOP_DAY_KEY)
    schema = corrections.aggregate_gross_and_net(
        spark.createDataFrame([], schemas.DELIVERED_LINE_SCHEMA)
    ).schema
    tables = (
        output.stored_table(f"restated_turnover/{name}", schema, upsert_merge)
        for name in ("original", "restated")
    )
    return corrections.apply_restatements(*(table.read() for table in tables))


def incremental_turnover(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Update daily turnover incrementally, one run per arrival month, so late files need no full recompute.

    Each run's totals are stored separately and tagged with the month's line count at that time. A month that
    has since gained lines is reprocessed, and its new totals replace the old ones. For all other months, only
    the arrival timestamps are read.
    """
    output = Output.at(spark, output_dir)
    valid_sales = read_valid_sales(spark, tables_dir, threshold)
    schema = turnover.aggregate_by_run(valid_sales, []).schema
    table = output.stored_table(
        "running_turnover", schema, make_upsert_merge("run", *SHOP_DAY_KEY)
    )
    monthly_counts = (
        read_sales(spark, tables_dir)
        .groupBy(turnover.arrival_month())
        .count()
        .collect()
    )
    run_names = {
        month: f"{month}-{line_count}-lines"
        for month, line_count in sorted(monthly_counts)
    }
    completed_runs = table.updates()
    pending_runs = {
        month: name for month, name in run_names.items() if name not in completed_runs
    }
    run_totals = materialize(turnover.aggregate_by_run(valid_sales, pending_runs))
    for month, name in pending_runs.items():
        table.update(run_totals.filter(F.col("run") == month), name)
    return turnover.convert_cents_to_currency(turnover.merge_run_totals(table.read()))


def registry_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored registry from a change feed of shop inserts, updates and deletes.

    The first run loads the registry export. After that only the feed is applied, and only new edits are written.
    """
    table = Output.at(spark, output_dir).stored_table(
        "registry", schemas.SHOP_UPDATE_SCHEMA, history.apply_edits
    )
    table.update(
        history.to_editable_registry(read_shops(spark, tables_dir)), name="export"
    )
    applied_change_ids = table.unmerged().select("change_id").dropna()
    new_edits = materialize(
        history.get_latest_edits(read_shop_updates(spark, tables_dir)).join(
            applied_change_ids, "change_id", "left_anti"
        )
    )
    if not new_edits.isEmpty():
        table.update(new_edits)
    return history.get_current_shops(table.read())


def registry_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each shop's effective-dated (SCD Type 2) history of company, format and promotion standard."""
    versions = history.build_shop_versions(
        read_shops(spark, tables_dir), read_shop_updates(spark, tables_dir)
    )
    return Output.at(spark, output_dir).write_table("registry_history", versions)


def turnover_as_of_company(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Attribute each shop-day's turnover exactly once, to the shop's company as of that day."""
    shops = read_shops(spark, tables_dir)
    updates = read_shop_updates(spark, tables_dir)
    return history.compute_turnover_by_as_of_owner(
        read_valid_sales(spark, tables_dir, threshold), shops, updates
    )


def settled_turnover(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute daily net sales for billing: deduplicate files, apply corrections and attribute each day once."""
    corrected_lines = corrections.deduplicate_and_correct_lines(
        read_sales(spark, tables_dir), read_resent_sales(spark, tables_dir)
    )
    shops = read_shops(spark, tables_dir)
    updates = read_shop_updates(spark, tables_dir)
    return history.compute_turnover_by_as_of_owner(
        valid_lines(corrected_lines, threshold), shops, updates
    )
