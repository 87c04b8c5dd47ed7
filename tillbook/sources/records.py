"""Parse CSV lines into typed records. No rows are dropped: invalid lines get a rejection `reason`."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook.errors import MalformedInputError
from tillbook.functions.csv_text import (
    ISO_DATE,
    null_if_missing,
    parse_value,
    split_fields,
)


def parse_records(
    lines_df: DataFrame,
    schema: StructType,
    positions: Sequence[Column | int],
    width: Column | int,
    required: Collection[str] = (),
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Add the columns of `schema`, parsed from `line`, and a rejection `reason` that is null for valid lines.

    `positions` gives the zero-based field index of each column, and `width` is the expected field count.
    Both may vary by row. Columns named in `required` must have a value.
    """
    raw_values = {name: F.col(f"_text_{name}") for name in schema.names}
    fields_df = lines_df.withColumn("_fields", split_fields(F.col("line"))).select(
        *lines_df.columns,
        F.array_size("_fields").alias("_found"),
        *(
            null_if_missing(F.get("_fields", pos)).alias(f"_text_{name}")
            for name, pos in zip(raw_values, positions)
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters do not split the line again. It also splits
    # the generated code in two; as a single method it is too large to JIT-compile and runs far slower.
    fields_df = fields_df.select(F.inline(F.array(F.struct("*"))))
    parsed_values = {
        field.name: parse_value(raw_values[field.name], field.dataType, date_format)
        for field in schema
    }
    typed_df = fields_df.withColumns(parsed_values)
    reason = F.when(F.isnull("_found"), "unclosed_quote").when(
        F.col("_found") != width, "wrong_field_count"
    )
    for field in schema:
        raw_value = raw_values[field.name]
        parsed_value = F.col(field.name)
        if field.name in required:
            reason = reason.when(raw_value.isNull(), f"missing_{field.name}")
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                raw_value.isNotNull() & parsed_value.isNull(), f"malformed_{field.name}"
            )
    return typed_df.select(*lines_df.columns, reason.alias("reason"), *schema.names)


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the `file_name`, raw `line` and `reason` of the records to quarantine."""
    return records_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def require_no_rejects(rejects_df: DataFrame) -> None:
    """Raise `MalformedInputError` with one example if any record was rejected."""
    example = rejects_df.first()
    if example is not None:
        raise MalformedInputError(
            f"{example.file_name}: {example.reason}: {example.line!r}"
        )


def count_by_reason(rejects_df: DataFrame) -> DataFrame:
    """Count the `rejects` and affected `files` per `reason`, with the first file by name as an example."""
    return (
        rejects_df.groupBy("reason", "file_name")
        .count()
        .groupBy("reason")
        .agg(
            F.sum("count").alias("rejects"),
            F.count("*").alias("files"),
            F.min("file_name").alias("example_file"),
        )
    )
