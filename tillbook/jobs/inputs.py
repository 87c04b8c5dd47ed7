"""Shared input reader used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.lines import valid_lines
from tillbook.sources.tables import read_sales


def read_valid_sales(
    spark: SparkSession, tables_dir: str, threshold: float
) -> DataFrame:
    """Read the sales lines whose gross total is below `threshold`, with line totals in cents."""
    return valid_lines(read_sales(spark, tables_dir), threshold)
