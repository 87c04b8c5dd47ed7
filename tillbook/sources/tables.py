"""Read the retail network's Parquet tables. Each is a file or directory named `<name>.parquet` in `tables_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillbook import files, schemas


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Both mean 'missing', but Spark would sort NaN above every number."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_columns})


def entry_name(table: str) -> str:
    """Return a table's file or directory name within the tables directory."""
    return f"{table}.parquet"


def _read(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        files.escape_glob(files.join(tables_dir, entry_name(name)))
    )
    # Project to the schema, because partition discovery would add partition columns or move them to the end.
    return nan_to_null(df.select(*schema.names))


def read_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the shop registry as exported. IDs may be missing or duplicated."""
    return _read(spark, tables_dir, "shops", schemas.SHOP_SCHEMA)


def read_shop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the updates made to the registry after it was exported."""
    return _read(spark, tables_dir, "shop_updates", schemas.SHOP_UPDATE_SCHEMA)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the sales lines as delivered by the shops."""
    return _read(spark, tables_dir, "shop_sales", schemas.DELIVERED_LINE_SCHEMA)


def read_resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the corrected deliveries, each of which restates whole days for one shop."""
    return _read(spark, tables_dir, "resent_sales", schemas.DELIVERED_LINE_SCHEMA)


def read_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the promotion definitions, one row per promotion, company and product."""
    return _read(spark, tables_dir, "promotions", schemas.PROMOTION_SCHEMA)


def read_sales_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived raw files of a sales drop folder, one row per file."""
    return _read(spark, tables_dir, "sales_files", schemas.ARCHIVED_FILE_SCHEMA)


def read_registry_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw CSV export of the registry, one row per line."""
    return _read(spark, tables_dir, "registry_csv", schemas.ARCHIVED_LINE_SCHEMA)


def read_promotion_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw CSV export of promotion definitions, one row per line."""
    return _read(spark, tables_dir, "promotion_csv", schemas.ARCHIVED_LINE_SCHEMA)
