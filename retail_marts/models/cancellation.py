"""Predict which sales will be cancelled or returned within 30 days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    when,
)

from retail_marts.config import Zones
from retail_marts.functions.dates import (
    DAY,
    period_number,
    seconds_between,
    start_of_day,
)
from retail_marts.models.classifier import (
    evaluate_classifier,
    fit_classifier,
    report_metrics,
    with_probability,
)
from retail_marts.models.registry import save_model
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.operators.joins import lookup_join
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint, scratch_table, scratch_zones

MODEL_NAME = "cancellation_risk"
FEATURES = ["product_odds", "customer_odds", "log_quantity", "oversize"]

RETURN_PERIOD = timedelta(days=30)

# Smoothing: a product's or customer's return rate outweighs the global rate after this many sales.
PRIOR_SALES = 40

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def label_sales(orders: DataFrame) -> DataFrame:
    """Return ``log_quantity`` and the ``returned`` label per customer, product and sale timestamp.

    Timestamps are bucketed into slots as long as the return period. A sale is labelled returned if
    the last return in its slot is at or after the sale, or the first return in the next slot is
    within the return period. This avoids join fan-out when a customer has many returns.
    """
    keys = _CUSTOMER_PRODUCT_KEYS
    period_seconds = RETURN_PERIOD.days * DAY
    order_lines = filter_dated_orders(orders).dropna(subset=keys)
    invoice_ts = col("invoice_date")
    slots_ahead = col("slots_ahead")
    slot = period_number(invoice_ts, period_seconds)

    sales = (
        order_lines.filter(col("quantity") > 0)
        .groupBy(*keys, "invoice_date")
        .agg(log(F.max("quantity")).alias("log_quantity"))
    )
    returns = (
        order_lines.filter(col("quantity") < 0)
        .withColumn("slots_ahead", explode(lit([0, 1])))
        .groupBy(*keys, (slot - slots_ahead).alias("slot"))
        .agg(
            F.max(when(slots_ahead == 0, invoice_ts)).alias("last_in_slot"),
            F.min(when(slots_ahead == 1, invoice_ts)).alias("first_in_next"),
        )
    )
    is_returned = (col("last_in_slot") >= invoice_ts) | (
        seconds_between(invoice_ts, col("first_in_next")) <= period_seconds
    )
    return lookup_join(sales.withColumn("slot", slot), returns, [*keys, "slot"]).select(
        *sales.columns, coalesce(is_returned, lit(False)).alias("returned")
    )


def with_return_history_features(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``FEATURES`` based on product and customer return rates in earlier labelled sales.

    ``oversize`` measures how far the quantity exceeds the product's average, which can indicate an
    order entry error.
    """
    return_count = count_if("returned")
    sale_count = count("*")
    global_rate = history.agg((return_count + 1) / (sale_count + 2)).first()[0]
    smoothed_rate = (return_count + PRIOR_SALES * global_rate) / (
        sale_count + PRIOR_SALES
    )
    log_odds_ratio = log(
        smoothed_rate / (1 - smoothed_rate) * (1 - global_rate) / global_rate
    )
    product_stats = history.groupBy("stock_code").agg(
        log_odds_ratio.alias("product_odds"), avg("log_quantity").alias("usual")
    )
    customer_stats = history.groupBy("customer_id").agg(
        log_odds_ratio.alias("customer_odds")
    )
    return (
        lookup_join(
            lookup_join(sales, product_stats, ["stock_code"]),
            customer_stats,
            ["customer_id"],
        )
        .fillna(0.0, ["product_odds", "customer_odds"])
        .withColumn(
            "oversize", greatest(col("log_quantity") - col("usual"), lit(0.0)) ** 2
        )
        .drop("usual")
    )


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    start: date = date(2024, 9, 1),
    end: date = date(2024, 12, 1),
    training_days: int = 120,
) -> DataFrame:
    """Return the predicted ``risk`` and ``returned`` label for each sale in ``[start, end)``.

    Training uses only sales whose return period ended by ``start``. The last ``training_days`` of
    those form the training set, and earlier sales supply its history features, which prevents
    target leakage. Also saves the model and publishes its evaluation metrics on the scored sales.
    """
    zones = zones or scratch_zones(spark)
    sales = scratch_table(label_sales(RawTables(spark, data_dir).orders))

    def is_before(day: date) -> Column:
        return col("invoice_date") < start_of_day(day)

    matured_sales = sales.filter(is_before(start - RETURN_PERIOD))
    is_history = is_before(start - RETURN_PERIOD - timedelta(training_days))
    train_df = checkpoint(
        with_return_history_features(
            matured_sales.filter(~is_history), matured_sales.filter(is_history)
        )
    )
    model = save_model(
        fit_classifier(train_df, FEATURES, "returned"), zones, MODEL_NAME
    )

    scoring_df = with_return_history_features(
        sales.filter(~is_before(start) & is_before(end)), matured_sales
    )
    predictions = checkpoint(
        with_probability(model, scoring_df, "risk").select(
            *_CUSTOMER_PRODUCT_KEYS, "invoice_date", "risk", "returned"
        )
    )
    report_metrics(
        evaluate_classifier(predictions, "risk", "returned"), zones, MODEL_NAME
    )
    return predictions
