"""Read headquarters' CSV exports of the shop registry and promotions. Fields are resolved by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.csv_text import ISO_DATE, is_blank
from tillbook.sources.folders import (
    BLOCK_BYTES,
    list_files,
    read_blocks,
    strip_carriage_return,
)
from tillbook.sources.records import parse_records


def read_export_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Recursively read the files in `folder` as `file_name` and `line` rows, skipping each file's first line.

    Dotfiles are ignored because they are checksums or incomplete uploads, not part of the export.
    """
    listing_df = list_files(spark, folder, recursive=True).filter(
        ~F.col("path").rlike(r"(^|/)\.")
    )
    lines_df = read_blocks(listing_df, folder, block_bytes).select(
        "file_name",
        F.isnull("heading").alias("is_first"),
        F.posexplode(F.split("content", "\n")).alias("at", "line"),
    )
    data_lines_df = lines_df.filter(~(F.col("is_first") & (F.col("at") == 0)))
    return data_lines_df.select(
        "file_name", strip_carriage_return(F.col("line")).alias("line")
    )


def get_archived_export_lines(archive_df: DataFrame) -> DataFrame:
    """Return `file_name` and `line` for the non-header lines of an export archived as one row per line."""
    return archive_df.filter(F.col("line_no") != 1).select("file_name", "line")


def parse_export(
    data_lines_df: DataFrame, schema: StructType, date_format: str = ISO_DATE
) -> DataFrame:
    """Parse every non-blank line into a record, keeping both valid and invalid records."""
    non_blank_df = data_lines_df.filter(~is_blank(F.col("line")))
    return parse_records(
        non_blank_df,
        schema,
        positions=range(len(schema)),
        width=len(schema),
        date_format=date_format,
    )


def select_valid_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid records, projected to the typed columns of `schema`."""
    return records_df.filter(F.col("reason").isNull()).select(*schema.names)
