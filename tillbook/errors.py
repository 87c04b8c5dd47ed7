"""Exceptions raised by jobs in strict mode."""


class DataQualityError(ValueError):
    """The input violates an enforced data quality rule."""


class MalformedInputError(DataQualityError):
    """A CSV file or record could not be parsed."""


class DuplicateShopIdError(DataQualityError):
    """The registry contains duplicate shop IDs, which would fan out sales rows in joins."""
