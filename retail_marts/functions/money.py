"""Helpers for aggregating amounts in cents and converting to currency units as the final step.

Integer sums are exact in a double up to 2**53. Totals in cents are therefore deterministic
regardless of partitioning or batching, unlike sums of fractional prices such as 0.1, and are much
cheaper to compute than sums of high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

CENTS_PER_UNIT = 100


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents. The result is whole unless the amount has fractional cents.

    Uses decimal arithmetic, since 1.005 * 100 is 100.49999999999999 in binary floating point.
    """
    decimal_cents = amount.try_cast("decimal(32, 15)") * CENTS_PER_UNIT
    return coalesce(decimal_cents.cast("double"), amount * CENTS_PER_UNIT)


def round_cents(cents: Column) -> Column:
    """Round to whole cents, with ties away from zero. Null becomes 0.

    Floating-point error is removed first, so that 0.49999999 is treated as 0.5.
    Most amounts are already whole and skip this slow step.
    """
    rounded = when(cents == rint(cents), cents).otherwise(F.round(F.round(cents, 6)))
    # Adding zero normalizes -0.0 (from a returned free item) to 0.0.
    return coalesce(rounded + 0.0, lit(0.0))


def to_money(cents: Column) -> Column:
    """Convert cents to currency units with two decimal places. Null becomes 0."""
    return round_cents(cents) / CENTS_PER_UNIT
