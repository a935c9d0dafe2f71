"""Find keys and country names that fail to match only because of spelling differences.

The loads use exact string matching. These checks give source system owners a list of values to
correct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
    upper,
)

from retail_marts.operators.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    load_star_schema,
    validate_customers,
)
from retail_marts.operators.joins import lookup_join, union_with_label


def normalize_key(key: Column) -> Column:
    """Trim and uppercase a key, and strip the trailing ``.0`` that spreadsheets add to numbers."""
    return regexp_replace(upper(trim(key)), r"\.0\z", "")


def suggest_key_corrections(
    orders: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Suggest corrections for orphan keys that match exactly one dimension key once normalized."""
    dimension_keys = dimension_df.select(key).distinct()
    unambiguous_keys = (
        dimension_keys.groupBy(normalize_key(col(key)).alias("plain"))
        .agg(F.min(key).alias("suggested_key"), count("*").alias("spellings"))
        .filter(col("spellings") == 1)
    )
    orphans = (
        orders.groupBy(key)
        .agg(count("*").alias("line_count"))
        .join(dimension_keys, key, "left_anti")
        .withColumn("plain", normalize_key(col(key)))
    )
    corrections = lookup_join(orphans, unambiguous_keys, ["plain"], "inner")
    return corrections.select(
        col(key).alias("key_value"), "suggested_key", "line_count"
    )


def find_country_variants(customers: DataFrame) -> DataFrame:
    """Return case, padding and Unicode composition variants of each country's most common name."""
    normalized_name = collate(lower(trim("country")), "UNICODE")
    spellings = (
        customers.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(count_distinct("customer_id").alias("num_customers"))
        .withColumn("name", normalized_name)
    )
    most_common = min_by("country", struct(-col("num_customers"), "country"))
    canonical_spellings = spellings.groupBy("name").agg(
        most_common.alias("usual_spelling")
    )
    return (
        spellings.join(canonical_spellings, "name")
        .filter(col("country") != col("usual_spelling"))
        .select("country", "usual_spelling", "num_customers")
    )


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan product and customer keys that are misspellings of published keys."""
    orders, products, customers = load_star_schema(spark, data_dir)
    corrections = {
        PRODUCTS.name: suggest_key_corrections(orders, products, PRODUCTS.key),
        CUSTOMERS.name: suggest_key_corrections(orders, customers, CUSTOMERS.key),
    }
    return union_with_label(corrections, "dimension")


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that split a country's customers and revenue across report rows."""
    return find_country_variants(validate_customers(spark, data_dir))
