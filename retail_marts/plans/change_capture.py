"""Change data capture (CDC) by comparing two full product exports."""

from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from retail_marts.config import Zones
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.joins import lookup_join, union_with_label
from retail_marts.sources.csv_archive import unpack_by_header
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish, write_rejects
from retail_marts.sources.storage import checkpoint, scratch_zones

NAME = "product_change_batch"


class ChangeSet(NamedTuple):
    """The differences between two product exports.

    ``changes`` has one row per stock code that was added, removed or changed.
    ``batch`` is the upsert input: the distinct new rows of the added and changed codes.
    ``not_carried`` has the codes whose change can't be upserted, with the ``reason``. The upsert
    never deletes, and it refuses multiple rows for an existing code.
    """

    changes: DataFrame
    batch: DataFrame
    not_carried: DataFrame


def capture_changes(old_export: DataFrame, new_export: DataFrame) -> ChangeSet:
    """Compare the valid, typed rows of two raw exports.

    Duplicate rows, whitespace padding and price formatting don't count as changes.
    """
    exports = {"old": old_export, "new": new_export}
    valid_exports = {name: PRODUCTS.accepted(df) for name, df in exports.items()}
    records = checkpoint(
        union_with_label(valid_exports, "export")
        .groupBy(PRODUCTS.columns)
        .agg(*[bool_or(col("export") == name).alias(f"in_{name}") for name in exports])
    )

    in_old, in_new = col("in_old"), col("in_new")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    changes = (
        records.groupBy("stock_code")
        .agg(
            change_type.alias("change_type"),
            F.max(when(in_old, col("unit_price"))).alias("old_price"),
            F.max(when(in_new, col("unit_price"))).alias("new_price"),
            count_if(in_new).alias("new_rows"),
        )
        .filter(col("change_type").isNotNull())
    )
    batch = lookup_join(records.filter(in_new), changes, ["stock_code"], "left_semi")
    is_ambiguous = (col("change_type") == "changed") & (col("new_rows") > 1)
    reason = when(col("new_rows") == 0, "removed").when(
        is_ambiguous, "several_new_rows"
    )
    unsupported_changes = changes.select("stock_code", reason.alias("reason")).dropna(
        subset="reason"
    )
    return ChangeSet(
        changes.drop("new_rows"), batch.select(PRODUCTS.columns), unsupported_changes
    )


def product_change_capture(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Publish the update batch between the initial and latest exports, and return the changes.

    The batch has the ``product_updates`` schema, and ``batch_date`` defaults to today (UTC). Stock
    codes whose change can't be upserted are written to the error zone.
    """
    zones = zones or scratch_zones(spark)
    raw = RawTables(spark, data_dir)
    change_set = capture_changes(
        raw.products, unpack_by_header(raw.product_files, PRODUCTS.headers)
    )
    raw_schema_columns = {
        "unit_price": col("unit_price").cast("string"),
        "batch_date": lit(batch_date or datetime.now(UTC).date()),
    }
    publish(change_set.batch.withColumns(raw_schema_columns), zones.output_of(NAME))
    write_rejects(change_set.not_carried, zones.errors_of(NAME))
    return change_set.changes
