"""Column expressions for rounding and aggregating monetary amounts.

Line totals are rounded once and then stored as whole cents in doubles. Integer addition in doubles is exact up
to 2**53 (about 90 trillion currency units), so sums are deterministic regardless of task completion order.
Amounts beyond that limit reduce the precision of the affected total, but cannot overflow and fail a job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this many cents, a double's string representation has the same digits as its integer value.
_MAX_FAST_PATH_CENTS = 1e15


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Round half to even at `places` decimal places, using double arithmetic throughout.

    Spark's `round` and `bround` use the decimal representation of a double and give different results for
    values such as 1.015. Adding 0.0 normalises negative zero.
    """
    scale = 10**places
    return F.rint(_to_column(value) * scale) / scale + 0.0


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, with the same rounding as `round_half_even`."""
    return F.rint(_to_column(amount) * 100) + 0.0


def to_decimal_cents(amount: Column | str) -> Column:
    """Convert an amount to `decimal(38, 0)` cents. Slower than `to_cents`, but sums stay exact even with outliers."""
    return F.rint(_to_column(amount) * 100).cast("decimal(38, 0)")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return _to_column(cents).cast("double") / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is zero."""
    return F.try_divide(numerator, denominator) * 100 + 0.0


def margin_percent(gross: Column | str, cost: Column | str) -> Column:
    """Compute the margin percentage from gross price and net cost. The retail network counts VAT as margin."""
    return percent(_to_column(gross) - _to_column(cost), gross)


def format_amount(amount: Column | str) -> Column:
    """Format an amount with a decimal point and two decimal places, preserving nulls.

    Spark casts doubles to decimals via a string, so all but extreme amounts take a fast path through a long.
    """
    cents = to_cents(amount)
    one_cent = F.lit(Decimal("0.01"))
    fast_path = (cents.cast("long").cast("decimal(15, 0)") * one_cent).cast("string")
    return F.when(F.abs(cents) < _MAX_FAST_PATH_CENTS, fast_path).otherwise(
        (to_decimal_cents(amount) * one_cent).cast("string")
    )
