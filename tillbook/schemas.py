"""Explicit schemas for every input, so that reads never need schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The shop registry. A null `left_on` means that the shop is still a member.
SHOP_SCHEMA = StructType(
    _fields(
        shop_id=LongType(),
        shop_name=StringType(),
        company=StringType(),
        shop_format=StringType(),
        sales_area=DoubleType(),
        total_area=DoubleType(),
        tills=IntegerType(),
        joined_on=DateType(),
        left_on=DateType(),
        employees=IntegerType(),
        apprentices=IntegerType(),
        stock_software=StringType(),
        promo_standard=StringType(),
    )
)

# A registry change (CDC) event: the full row after the change, or the deletion of a shop.
SHOP_UPDATE_SCHEMA = StructType(
    _fields(change_id=LongType(), changed_at=TimestampNTZType(), removed=BooleanType())
    + SHOP_SCHEMA.fields
)

# A sales line as recorded by a till. `unit_gross` includes VAT; `unit_cost` and `unit_net` do not.
SALES_LINE_SCHEMA = StructType(
    _fields(
        shop_id=LongType(),
        ean=StringType(),
        quantity=DoubleType(),
        vat_rate=DoubleType(),
        unit_cost=DoubleType(),
        unit_gross=DoubleType(),
        unit_net=DoubleType(),
        sale_date=DateType(),
    )
)

# Sales lines with ingestion metadata: the source file and, for delivered lines, its arrival time.
LOADED_LINE_SCHEMA = StructType(
    SALES_LINE_SCHEMA.fields + _fields(source_file=StringType())
)
DELIVERED_LINE_SCHEMA = StructType(
    LOADED_LINE_SCHEMA.fields + _fields(received_at=TimestampNTZType())
)

# One product in one company's promotion, valid from `valid_from` to `valid_to` inclusive.
PROMOTION_SCHEMA = StructType(
    _fields(
        promo_type=StringType(),
        promo_name=StringType(),
        valid_from=DateType(),
        valid_to=DateType(),
        company=StringType(),
        promo_ean=LongType(),
        shelf_gross=DoubleType(),
        item_status=StringType(),
    )
)

# Raw CSV archived in a table, with one row per file or one row per text line.
ARCHIVED_FILE_SCHEMA = StructType(
    _fields(
        file_name=StringType(), received_at=TimestampNTZType(), content=StringType()
    )
)
ARCHIVED_LINE_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line=StringType())
)
