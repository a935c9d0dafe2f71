"""Customer RFM scoring and cohort retention reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    trunc,
)

from retail_marts.functions.dates import day_of, start_of_day
from retail_marts.functions.money import to_money
from retail_marts.operators.conform import filter_dated_orders, filter_purchases
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.ranking import with_band_scores
from retail_marts.operators.valuation import with_line_value
from retail_marts.sources.raw_tables import RawTables


def compute_rfm_scores(
    orders: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Score recency, frequency and monetary value from 1 (worst) to 5 on orders before ``as_of``.

    Returns reduce monetary value but don't affect recency or frequency.
    Only monetary value needs prices, so invoice numbers and dates are left out of the price join.
    """
    lines = filter_dated_orders(orders).filter(
        col("customer_id").isNotNull() & (col("invoice_date") < start_of_day(as_of))
    )
    recency_frequency = (
        lines.filter(col("quantity") > 0)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), day_of(F.max("invoice_date"))).alias("recency_days"),
            count_distinct("invoice_no").alias("frequency"),
        )
    )
    monetary = to_money(F.sum("cents")).alias("monetary")
    customer_spend = (
        with_line_value(lines, products).groupBy("customer_id").agg(monetary)
    )
    rfm = recency_frequency.join(customer_spend, "customer_id")
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_band_scores(rfm, measures, bands=5)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    month = trunc(day_of(col("invoice_date")), "month").alias("month")
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_purchases(orders)
        .select("customer_id", month)
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Report RFM scores for customers with purchases, using the prices of valid products."""
    raw = RawTables(spark, data_dir)
    return compute_rfm_scores(raw.orders, PRODUCTS.accepted(raw.products), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort that purchases in each subsequent month."""
    return compute_cohort_retention(RawTables(spark, data_dir).orders)
