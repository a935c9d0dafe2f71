"""Revenue trend reports for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_date, year

from retail_marts.functions.dates import day_of, year_and_month
from retail_marts.functions.money import to_cents, to_money
from retail_marts.operators.conform import filter_dated_orders, cast_orders
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.operators.subtotals import aggregate_grouping_sets
from retail_marts.operators.valuation import (
    aggregate_sales_by_country,
    sum_by_country,
    with_countries,
    with_line_value,
)
from retail_marts.sources.storage import scratch_table

CUBE_GRAINS = {
    "country_month": ["country", "year", "month"],
    "country_year": ["country", "year"],
    "country": ["country"],
    "month": ["year", "month"],
    "year": ["year"],
    "total": [],
}

# 52 weeks, so that a day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def build_cube(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue and exact invoice and customer counts at every grain in ``CUBE_GRAINS``.

    Distinct counts are non-additive, so each grain needs its own copy of the input rows. The counts
    need no prices and use lines deduplicated to invoice level. Only revenue requires the product
    join, which spreads an invoice's lines across partitions.
    """
    lines = cast_orders(orders).withColumns(year_and_month(col("invoice_date")))
    invoices = lines.select("customer_id", "invoice_no", "year", "month").distinct()
    invoices_with_country = scratch_table(with_countries(invoices, customers))
    finest_grain = CUBE_GRAINS["country_month"]
    sales = sum_by_country(
        with_line_value(lines, products), customers, ["year", "month"], ["cents"]
    )
    revenue_totals = aggregate_grouping_sets(
        sales, CUBE_GRAINS, to_money(F.sum("cents")).alias("revenue")
    )
    customer_counts = aggregate_grouping_sets(
        invoices_with_country.select("customer_id", *finest_grain).distinct(),
        CUBE_GRAINS,
        count_distinct("customer_id").alias("customer_count"),
    )
    invoice_count_expr = count_distinct("invoice_no").alias("invoice_count")
    invoice_counts = aggregate_grouping_sets(
        invoices_with_country, CUBE_GRAINS, invoice_count_expr
    )
    return (
        customer_counts.unionByName(invoice_counts, allowMissingColumns=True)
        .unionByName(revenue_totals, allowMissingColumns=True)
        .groupBy("grain", *finest_grain)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("revenue", "invoice_count", "customer_count")
            ]
        )
    )


def daily_revenue(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute net ``revenue`` for each country and ``order_date`` with at least one order line."""
    lines = filter_dated_orders(orders).withColumn(
        "order_date", day_of(col("invoice_date"))
    )
    sales = aggregate_sales_by_country(lines, products, customers, ["order_date"])
    return sales.select(
        "country", "order_date", to_money(col("cents")).alias("revenue")
    )


def with_trend(daily: DataFrame) -> DataFrame:
    """Add rolling 7-day, year-to-date and prior-year revenue to the ``daily_revenue`` output.

    The windows use date ranges rather than row counts, so days without sales don't extend them.
    """
    country_window = Window.partitionBy("country").orderBy(unix_date("order_date"))
    ytd_window = Window.partitionBy("country", year("order_date")).orderBy("order_date")
    year_ago_window = country_window.rangeBetween(
        -YEAR_OVER_YEAR_LAG_DAYS, -YEAR_OVER_YEAR_LAG_DAYS
    )
    total_cents = F.sum(to_cents(col("revenue")))
    return daily.withColumns(
        {
            "revenue_7d": to_money(
                total_cents.over(country_window.rangeBetween(-6, 0))
            ),
            "revenue_ytd": to_money(total_cents.over(ytd_window)),
            "revenue_year_ago": F.max("revenue").over(year_ago_window),
        }
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, invoices and customers by country, year and month, with all subtotals."""
    return build_cube(*load_star_schema(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per country with rolling 7-day, year-to-date and prior-year metrics."""
    return with_trend(daily_revenue(*load_star_schema(spark, data_dir)))
