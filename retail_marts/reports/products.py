"""Product sales reports: price-volume analysis and ABC classification by revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from retail_marts.functions.money import to_money, round_cents
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.ranking import compute_running_totals, compute_value_ranks
from retail_marts.operators.valuation import build_price_lookup
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint


def net_units(orders: DataFrame) -> DataFrame:
    """Sum net ``units`` (sold minus returned) per stock code. Supports streaming input."""
    return (
        cast_orders(orders).groupBy("stock_code").agg(F.sum("quantity").alias("units"))
    )


def join_price_and_units(units: DataFrame, products: DataFrame) -> DataFrame:
    """Join each product's mean price to its ``units``, dropping unknown products.

    A product listed k times has its units counted k times, matching a line-level join's fan-out.
    Both sides are aggregates without a hot key, so a plain join can reuse their partitioning.
    """
    return units.join(build_price_lookup(products), "stock_code").select(
        *units.drop("units").columns,
        col("mean_price").alias("average_unit_price"),
        (col("units") * col("listings")).alias("total_quantity_sold"),
    )


def price_and_volume(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean price and net units of each ordered product."""
    return join_price_and_units(net_units(orders), products)


def correlate_price_and_volume(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the Pearson and Spearman correlations between price and net units as one row.

    Prices are rounded to six decimals so that floating-point error in a mean doesn't break ties.
    """
    observations = checkpoint(
        price_and_volume(orders, products)
        .select(
            F.round("average_unit_price", 6).alias("price"),
            col("total_quantity_sold").cast("double").alias("units"),
        )
        .dropna()
    )
    measures = ["price", "units"]
    value_ranks, _ = compute_value_ranks(
        observations, [col(measure) for measure in measures]
    )
    mean_rank = col("below") + (col("ties") + 1) / 2
    for index, measure in enumerate(measures):
        ranks = value_ranks.filter(col("measure") == index).select(
            col("value").alias(measure), mean_rank.alias(f"{measure}_rank")
        )
        observations = lookup_join(observations, ranks, [measure])
    return observations.agg(
        count("*").alias("product_count"),
        _safe_correlation("price", "units").alias("pearson"),
        _safe_correlation("price_rank", "units_rank").alias("spearman"),
    )


def classify_by_revenue(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        net_units(orders)
        .join(build_price_lookup(products), "stock_code")
        .select(
            "stock_code", round_cents(col("units") * col("unit_cents")).alias("cents")
        )
        .filter(col("cents") > 0)
    )
    ranked, totals = compute_running_totals(
        product_revenue,
        [desc("cents"), "stock_code"],
        {"products_ahead": lit(1), "cents_ahead": col("cents")},
    )
    preceding_cents = col("cents_ahead")
    total_cents = totals["cents_ahead"]
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        to_money(col("cents")).alias("revenue"),
        (col("products_ahead") + 1).alias("rank"),
        ((preceding_cents + col("cents")) / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean price and net units per product from the unvalidated tables."""
    raw = RawTables(spark, data_dir)
    return price_and_volume(raw.orders, raw.products)


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between price and volume across all valid products."""
    raw = RawTables(spark, data_dir)
    return correlate_price_and_volume(raw.orders, PRODUCTS.accepted(raw.products))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid products as A (the first 80% of revenue), B (up to 95%) or C."""
    raw = RawTables(spark, data_dir)
    return classify_by_revenue(raw.orders, PRODUCTS.accepted(raw.products))


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant column to avoid dividing by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
