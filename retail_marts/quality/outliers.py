"""Flag outlier quantities that are likely data entry errors before they distort the reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from retail_marts.operators.conform import cast_orders
from retail_marts.operators.joins import lookup_join
from retail_marts.sources.raw_tables import RawTables

MAD_MULTIPLIER = 20
MIN_SALES = 20


def compute_quantity_stats(orders: DataFrame) -> DataFrame:
    """Compute the sales count, median quantity and median absolute deviation (MAD) per stock code.

    Both medians are exact. They are computed from a histogram, so the rows needed per product scale
    with its number of distinct quantities rather than its number of sales.
    """
    histogram = (
        cast_orders(orders)
        .filter(col("stock_code").isNotNull() & (col("quantity") > 0))
        .groupBy("stock_code", "quantity")
        .count()
        .withColumn("sales", F.sum("count").over(Window.partitionBy("stock_code")))
    )
    with_median = _with_median(
        histogram, col("quantity").cast("double"), "median_quantity"
    )
    abs_deviation = F.abs(col("quantity") - col("median_quantity"))
    with_mad = _with_median(with_median, abs_deviation, "median_deviation")
    return with_mad.select(
        "stock_code", "sales", "median_quantity", "median_deviation"
    ).distinct()


def compute_quantity_limits(
    orders: DataFrame, mad_multiplier: float = MAD_MULTIPLIER
) -> DataFrame:
    """Return quantity statistics and an upper limit for products with at least ``MIN_SALES`` sales.

    ``limit`` is the median plus ``mad_multiplier`` times the MAD, using a minimum MAD of one unit.
    """
    limit = col("median_quantity") + mad_multiplier * greatest(
        "median_deviation", lit(1.0)
    )
    return (
        compute_quantity_stats(orders)
        .filter(col("sales") >= MIN_SALES)
        .withColumn("limit", limit)
    )


def find_outliers(
    orders: DataFrame, mad_multiplier: float = MAD_MULTIPLIER
) -> DataFrame:
    """Return sales above their product's limit, joining only lines large enough to qualify."""
    candidates = cast_orders(orders).filter(col("quantity") > mad_multiplier)
    return (
        lookup_join(
            candidates,
            compute_quantity_limits(orders, mad_multiplier),
            ["stock_code"],
            "inner",
        )
        .filter(col("quantity") > col("limit"))
        .select(
            "invoice_no",
            "stock_code",
            "quantity",
            "invoice_date",
            "median_quantity",
            "median_deviation",
        )
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales whose quantity is far above the product's median."""
    return find_outliers(RawTables(spark, data_dir).orders)


def _with_median(histogram: DataFrame, value: Column, output_column: str) -> DataFrame:
    product_window = Window.partitionBy("stock_code")
    twice_cumulative_count = 2 * col("reached")
    lower = F.min(when(twice_cumulative_count >= col("sales"), value)).over(
        product_window
    )
    upper = F.min(when(twice_cumulative_count > col("sales"), value)).over(
        product_window
    )
    return (
        histogram.withColumn(
            "reached", F.sum("count").over(product_window.orderBy(value))
        )
        .withColumn(output_column, (lower + upper) / 2)
        .drop("reached")
    )
