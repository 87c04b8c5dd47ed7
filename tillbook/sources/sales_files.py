"""Read the shops' sales files, resolving columns from each file's header.

Readers return *records*: `file_name`, `received_at`, `is_header`, `line`, `reason` and the sales line columns.
Every delivery has exactly one header record. If that record has a rejection reason, the whole file is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.csv_text import is_blank, split_fields
from tillbook.schemas import LOADED_LINE_SCHEMA, SALES_LINE_SCHEMA
from tillbook.sources.folders import BLOCK_BYTES, read_blocks, strip_carriage_return
from tillbook.sources.records import parse_records

# Maps each sales line column to the CSV header name that the tills write.
HEADER_NAMES = {
    "shop_id": "Shop_ID",
    "ean": "Kod",
    "quantity": "Ilosc",
    "vat_rate": "StawkaVAT",
    "unit_cost": "shop_zn",
    "unit_gross": "shop_sb",
    "unit_net": "shop_sn",
    "sale_date": "data",
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_delivery(file_name: Column) -> Column:
    """Return whether a file is a top-level `*.csv` in the drop folder, which excludes backups and subdirectories."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def parse_archived_records(archive_df: DataFrame) -> DataFrame:
    """Parse records from the deliveries in an archive of `file_name`, `received_at` and `content` rows."""
    deliveries_df = archive_df.filter(is_delivery(F.col("file_name")))
    return _parse_lines(
        _split_into_lines(
            deliveries_df.withColumn("heading", F.lit(None).cast("string"))
        )
    )


def read_folder_records(
    listing_df: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read records from the deliveries in a drop folder listing. No other file is opened."""
    return _parse_lines(
        _split_into_lines(
            read_blocks(
                listing_df.filter(is_delivery(F.col("file_name"))), folder, block_bytes
            )
        )
    )


def to_sales_lines(
    records_df: DataFrame, schema: StructType = LOADED_LINE_SCHEMA
) -> DataFrame:
    """Return the valid records as sales lines with `source_file` and, if `schema` includes it, `received_at`."""
    return (
        records_df.filter(_is_valid_record())
        .withColumnRenamed("file_name", "source_file")
        .select(*schema.names)
    )


def audit_files(listing_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per listed `file_name` with its status ('skipped', 'rejected' or 'loaded') and statistics."""
    valid_sale_date = F.when(_is_valid_record(), F.col("sale_date"))
    file_stats_df = (
        records_df.groupBy(
            "file_name", F.when(_is_valid_record(), F.col("shop_id")).alias("shop_id")
        )
        .agg(
            F.bool_or(F.col("is_header") & F.col("reason").isNull()).alias("loaded"),
            F.count_if(_is_valid_record()).alias("good_records"),
            F.count_if(~F.col("is_header") & F.col("reason").isNotNull()).alias(
                "bad_records"
            ),
            F.min(valid_sale_date).alias("first_day"),
            F.max(valid_sale_date).alias("last_day"),
        )
        .groupBy("file_name")
        .agg(
            F.bool_or("loaded").alias("loaded"),
            F.sum("good_records").alias("good_records"),
            F.sum("bad_records").alias("bad_records"),
            F.count("shop_id").alias("shops"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    status = F.when(~is_delivery(F.col("file_name")), "skipped").when(
        F.col("loaded"), "loaded"
    )
    return listing_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        status.otherwise("rejected").alias("status"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("good_records", "bad_records", "shops")
        ),
        "first_day",
        "last_day",
    )


def _is_valid_record() -> Column:
    return ~F.col("is_header") & F.col("reason").isNull()


def _with_layout(headers_df: DataFrame) -> DataFrame:
    """Parse `header` into the field count (`width`) and column `positions`, which is null if any column is missing."""
    positions = F.array(
        *(
            F.array_position("_names", name).cast("int") - 1
            for name in HEADER_NAMES.values()
        )
    )
    return (
        headers_df.withColumn("_names", split_fields(F.col("header")))
        .withColumns(
            {
                "width": F.size("_names"),
                "positions": F.when(F.array_min(positions) >= 0, positions),
            }
        )
        .drop("_names", "header")
    )


def _split_into_lines(blocks_df: DataFrame) -> DataFrame:
    """Split blocks into non-blank lines with their file's layout. Only a file's first block yields the header."""
    text = F.col("content")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.filter(
        F.split(F.coalesce(F.concat("heading", text), without_bom), "\n"),
        lambda line: ~is_blank(line),
    )
    split_df = blocks_df.select(
        "file_name",
        "received_at",
        F.isnull("heading").alias("is_first"),
        lines.alias("lines"),
    )
    return (
        _with_layout(
            split_df.withColumn("header", strip_carriage_return(F.get("lines", 0)))
        )
        .select("*", F.posexplode_outer("lines").alias("at", "line"))
        .withColumns(
            {
                "is_header": F.zeroifnull("at") == 0,
                "line": strip_carriage_return(F.col("line")),
            }
        )
        .filter(F.col("is_first") | ~F.col("is_header"))
        .drop("lines", "at", "is_first")
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    has_valid_header = F.col("positions").isNotNull()
    records_df = parse_records(
        lines_df.filter(has_valid_header | F.col("is_header")),
        SALES_LINE_SCHEMA,
        positions=[
            F.col("positions")[index] for index in range(len(SALES_LINE_SCHEMA))
        ],
        width=F.col("width"),
        required={"shop_id"},
    )
    reason = (
        F.when(~F.col("is_header"), F.col("reason"))
        .when(F.col("line").isNull(), "empty_file")
        .when(~has_valid_header, "missing_columns")
    )
    return (
        records_df.withColumn("reason", reason)
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .drop("width", "positions")
    )
