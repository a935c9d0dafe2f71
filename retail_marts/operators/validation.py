"""Split rows into valid and rejected sets using named validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from retail_marts.functions.parsing import parse_quantity, parse_time
from retail_marts.operators.joins import quoted

Rules = Mapping[str, Column]

# Stock codes for goods start with a digit; those for services such as postage don't.
GOODS_CODE_PATTERN = "^[0-9]"


def product_rules() -> Rules:
    """Return rules requiring a goods stock code and a description. The price is not validated."""
    return {
        "stock_code": col("stock_code").rlike(GOODS_CODE_PATTERN),
        "description": col("description").isNotNull(),
    }


def customer_rules() -> Rules:
    """Return rules requiring a customer id and a country."""
    return {
        "customer_id": col("customer_id").isNotNull(),
        "country": col("country").isNotNull(),
    }


def order_rules() -> Rules:
    """Return the rules for raw order lines.

    A line needs an invoice number, a goods stock code, and a parseable quantity and date. Guest
    orders and returns are valid.
    """
    return {
        "invoice_no": col("invoice_no").isNotNull(),
        "stock_code": col("stock_code").rlike(GOODS_CODE_PATTERN),
        "quantity": parse_quantity(col("quantity")).isNotNull(),
        "invoice_date": parse_time(col("invoice_date")).isNotNull(),
    }


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_valid`` and ``failed_rules``, the comma-separated failed rule names (null if none).

    A rule that evaluates to null fails, so every row is either valid or rejected.
    """
    failures = [when(~_passes_rule(rule), lit(name)) for name, rule in rules.items()]
    failed_rules = col("failed_rules")
    return df.withColumn("failed_rules", concat_ws(",", *failures)).select(
        *map(quoted, df.columns),
        (failed_rules == "").alias("is_valid"),
        when(failed_rules != "", failed_rules).alias("failed_rules"),
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule, using plain filters to allow predicate pushdown."""
    for rule in rules.values():
        df = df.filter(rule)
    return df


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, unchanged except for an added ``failed_rules``."""
    return check_rules(df, rules).filter(~col("is_valid")).drop("is_valid")


def _passes_rule(rule: Column) -> Column:
    return coalesce(rule, lit(False))
