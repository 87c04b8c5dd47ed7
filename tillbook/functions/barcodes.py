"""Barcode normalisation and validation. Source formats vary, so the numeric value is used as the product key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTIN length bounds after stripping leading zeros: from an EAN-8 that starts with 0 up to a GTIN-14.
_MIN_GTIN_LENGTH = 7
_MAX_GTIN_LENGTH = 14


def barcode_key(ean: Column | str) -> Column:
    """Cast the trimmed barcode to a long if it is 1 to 18 ASCII digits; otherwise return null."""
    digits = F.trim(ean)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.cast("long"))


def classify_barcode(product_key: Column) -> Column:
    """Classify a barcode key as 'not_numeric', 'other_length', 'ok' or 'bad_check_digit'."""
    checksum = sum(
        F.floor(product_key / 10**position) % 10 * (3 if position % 2 else 1)
        for position in range(_MAX_GTIN_LENGTH)
    )
    return (
        F.when(product_key.isNull(), "not_numeric")
        .when(
            ~product_key.between(
                10 ** (_MIN_GTIN_LENGTH - 1), 10**_MAX_GTIN_LENGTH - 1
            ),
            "other_length",
        )
        .when(checksum % 10 == 0, "ok")
        .otherwise("bad_check_digit")
    )
