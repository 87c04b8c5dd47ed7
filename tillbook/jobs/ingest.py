"""Ingest raw CSV into typed tables. Malformed input is quarantined, and also fails the job in `strict` mode."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import files, schemas
from tillbook.functions.csv_text import ISO_DATE
from tillbook.operators import turnover
from tillbook.operators.lines import ANOMALY_THRESHOLD, valid_lines
from tillbook.plans.workspace import cached, new_scratch_path, run_concurrently
from tillbook.sinks.output import Output
from tillbook.sources import exports, sales_files
from tillbook.sources.archive import unpack_files
from tillbook.sources.folders import list_files
from tillbook.sources.records import count_by_reason, rejected, require_no_rejects
from tillbook.sources.tables import (
    entry_name,
    read_promotion_archive,
    read_registry_archive,
    read_sales_archive,
)

# Expected subfolders of the source folder.
REGISTRY_FOLDER = "shop_list"
SALES_FOLDER = "shop_sale"
PROMOTIONS_FOLDER = "shop_promotion"


def _load_with_quarantine(
    name: str, records_df: DataFrame, valid_df: DataFrame, output: Output, strict: bool
) -> DataFrame:
    """Quarantine rejected records and write `valid_df` to table `name`, caching `records_df` to parse it only once."""
    with cached(records_df):
        quarantined_df = output.quarantine(name, rejected(records_df))
        if strict:
            require_no_rejects(quarantined_df)
        return output.write_table(entry_name(name), valid_df)


def ingest_export(
    name: str,
    lines_df: DataFrame,
    schema: StructType,
    output: Output,
    strict: bool,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Ingest the lines of a registry or promotions export into the typed table `name` and return it."""
    records_df = exports.parse_export(lines_df, schema, date_format)
    return _load_with_quarantine(
        name,
        records_df,
        exports.select_valid_records(records_df, schema),
        output,
        strict,
    )


def ingest_sales_folder(
    folder: str,
    output: Output,
    strict: bool,
    schema: StructType = schemas.LOADED_LINE_SCHEMA,
) -> DataFrame:
    """Ingest the sales files in a drop folder into the typed table `shop_sales` and return it."""
    records_df = sales_files.read_folder_records(
        list_files(output.spark, folder), folder
    )
    return _load_with_quarantine(
        "shop_sales",
        records_df,
        sales_files.to_sales_lines(records_df, schema),
        output,
        strict,
    )


def ingest_source_folder(
    source_dir: str,
    output: Output,
    strict: bool,
    date_format: str,
    line_schema: StructType = schemas.LOADED_LINE_SCHEMA,
) -> list[DataFrame]:
    """Ingest the three CSV inputs into typed tables and return the shops, sales and promotions DataFrames.

    `date_format` applies only to the two headquarters exports. Point-of-sale files always use ISO dates.
    """

    def load_export(name: str, folder: str, schema: StructType) -> DataFrame:
        lines_df = exports.read_export_lines(
            output.spark, files.join(source_dir, folder)
        )
        return ingest_export(name, lines_df, schema, output, strict, date_format)

    return run_concurrently(
        output.spark,
        lambda: load_export("shops", REGISTRY_FOLDER, schemas.SHOP_SCHEMA),
        lambda: ingest_sales_folder(
            files.join(source_dir, SALES_FOLDER), output, strict, line_schema
        ),
        lambda: load_export("promotions", PROMOTIONS_FOLDER, schemas.PROMOTION_SCHEMA),
    )


def import_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Ingest a source folder of CSV files into the `tables` folder for downstream jobs.

    Returns the sales lines, using the source file's modification time as each line's arrival time.
    """
    output = Output.at(spark, output_dir)
    _, sales_df, _ = ingest_source_folder(
        source_dir, output, strict, date_format, schemas.DELIVERED_LINE_SCHEMA
    )
    return sales_df


def load_shop_registry(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Load the registry CSV export into a typed table, keeping duplicate and incomplete rows."""
    lines_df = exports.get_archived_export_lines(
        read_registry_archive(spark, tables_dir)
    )
    return ingest_export(
        "shops",
        lines_df,
        schemas.SHOP_SCHEMA,
        Output.at(spark, output_dir),
        strict,
        date_format,
    )


def load_promotions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Load the promotion definitions CSV into a typed table."""
    lines_df = exports.get_archived_export_lines(
        read_promotion_archive(spark, tables_dir)
    )
    return ingest_export(
        "promotions",
        lines_df,
        schemas.PROMOTION_SCHEMA,
        Output.at(spark, output_dir),
        strict,
        date_format,
    )


def load_sales_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Restore the archived drop folder and load it into one table, parsing each file using its own header."""
    folder = unpack_files(
        read_sales_archive(spark, tables_dir), new_scratch_path(spark, "drop")
    )
    return ingest_sales_folder(folder, Output.at(spark, output_dir), strict)


def sales_file_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every file in the drop folder so that none is silently skipped."""
    archive_df = read_sales_archive(spark, tables_dir)
    audit_df = sales_files.audit_files(
        archive_df.select("file_name"), sales_files.parse_archived_records(archive_df)
    )
    return Output.at(spark, output_dir).write_table("sales_file_audit", audit_df)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rejected files and records by CSV input and rejection reason, to help prioritise fixes."""
    inputs = {
        "shops": exports.parse_export(
            exports.get_archived_export_lines(read_registry_archive(spark, tables_dir)),
            schemas.SHOP_SCHEMA,
        ),
        "shop_sales": sales_files.parse_archived_records(
            read_sales_archive(spark, tables_dir)
        ),
        "promotions": exports.parse_export(
            exports.get_archived_export_lines(
                read_promotion_archive(spark, tables_dir)
            ),
            schemas.PROMOTION_SCHEMA,
        ),
    }
    counts = (
        count_by_reason(rejected(df)).select(F.lit(name).alias("input"), "*")
        for name, df in inputs.items()
    )
    return reduce(DataFrame.unionByName, counts)


def turnover_from_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Compute daily turnover from raw CSV, grouped by source file to preserve lineage."""
    output = Output.at(spark, output_dir)
    sales_df, shops_df = run_concurrently(
        spark,
        lambda: load_sales_files(spark, tables_dir, output.root, strict=strict),
        lambda: load_shop_registry(spark, tables_dir, output.root, strict=strict),
    )
    turnover_df = turnover.compute_daily_turnover(
        valid_lines(sales_df, threshold), shops_df, also_by=["source_file"]
    )
    return output.write_table("turnover_by_file", turnover_df)
