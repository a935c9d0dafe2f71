"""Parse raw strings into numbers and timestamps. Malformed values become null, even in ANSI mode.

Each parser validates the format with a regex first. Spark's casts accept more than the feeds allow
(e.g. ``1e2`` or ``4d``) and reject other values by throwing, which is slow on dirty data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring_index, try_to_timestamp, when

# Quantity, price and timestamp formats used by the source systems.
QUANTITY_REGEX = r"\A\s*[+-]?[0-9]+(\.[0-9]*)?\s*\z"
PRICE_REGEX = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
TIMESTAMP_REGEX = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "M/d/yyyy H:mm"


def parse_quantity(text: Column) -> Column:
    """Parse a quantity as a 32-bit integer. Fractions are truncated, so ``-3.75`` becomes -3."""
    return when(
        text.rlike(QUANTITY_REGEX), substring_index(text, ".", 1).try_cast("int")
    )


def parse_price(text: Column) -> Column:
    """Parse a finite price. ``NaN`` and ``Infinity`` become null, as they would corrupt totals."""
    price = when(text.rlike(PRICE_REGEX), text.try_cast("double"))
    return when(F.abs(price) < float("inf"), price)


def parse_time(text: Column) -> Column:
    """A time such as ``1/18/2024 9:05``, read as UTC whatever the session's time zone."""
    utc_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit(f"{TIMESTAMP_FORMAT}X")
    )
    return when(text.rlike(TIMESTAMP_REGEX), utc_timestamp)


# Parsers for the raw columns whose target type is not string.
PARSERS = {
    "quantity": parse_quantity,
    "invoice_date": parse_time,
    "unit_price": parse_price,
}
