"""Identify on-time order lines and handle late data.

Lateness is determined per line, from its event time and arrival time. A watermark alone is not
enough: one line dated ten years ahead would make all the others late, and the result would depend
on batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_millis

from retail_marts.config import Zones
from retail_marts.functions.dates import HOUR, seconds_between
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.streaming.runner import append_to_table, read_checkpoint_watermark

ALLOWED_DELAY_HOURS = 48
WATERMARK_HOURS = ALLOWED_DELAY_HOURS + 1


def is_on_time(ordered_at: Column) -> Column:
    """Return whether ``file_hour`` is within the allowed delay after ``ordered_at``; never null."""
    delay = seconds_between(ordered_at, col("file_hour"))
    return coalesce(delay.between(0, ALLOWED_DELAY_HOURS * HOUR), lit(False))


def filter_on_time_lines(lines: DataFrame) -> DataFrame:
    """Return the typed lines that arrived on time."""
    return filter_dated_orders(lines).filter(is_on_time(col("invoice_date")))


def with_watermark(on_time_lines: DataFrame) -> DataFrame:
    """Add a watermark to the output of ``filter_on_time_lines``, solely to evict old state.

    The watermark delay exceeds the allowed delay, so no rows are dropped as long as files are read
    in arrival order. ``append_in_order`` handles out-of-order files.
    """
    return on_time_lines.withWatermark("invoice_date", f"{WATERMARK_HOURS} hours")


def append_in_order(
    lines: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    zones: Zones,
    table_name: str,
) -> DataFrame:
    """Append the output of a ``transform`` that uses ``with_watermark``, and return the table.

    A delayed file may land days after newer ones. Its lines are on time by their own timestamps,
    but the state they need has been evicted. They are written to the error zone in raw form.
    """
    checkpoint_path = zones.state_of(table_name)
    watermark_ms = lit(
        read_checkpoint_watermark(lines.sparkSession, checkpoint_path)
    ).cast("long")
    is_behind_watermark = coalesce(
        unix_millis("invoice_date") <= watermark_ms, lit(False)
    )
    typed_lines = filter_on_time_lines(
        lines.withColumn("as_sent", struct(*lines.columns))
    )
    # Cheap pre-filter: implied by being on time and behind the watermark, but parses no dates.
    is_old_file = (
        unix_millis("file_hour") <= watermark_ms + WATERMARK_HOURS * HOUR * 1000
    )
    rejected_lines = typed_lines.filter(is_old_file & is_behind_watermark).select(
        "as_sent.*"
    )
    append_to_table(
        rejected_lines, zones.errors_of(table_name), f"{checkpoint_path}_set_aside"
    )
    in_order_lines = typed_lines.filter(~is_behind_watermark).drop("as_sent")
    return append_to_table(
        transform(in_order_lines), zones.output_of(table_name), checkpoint_path
    )
