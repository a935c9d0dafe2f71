"""Test quick cancellations under key skew: many simultaneous invoices for one customer and product."""

import pytest
from pyspark.sql.functions import spark_partition_id

from retail_marts.streaming.cancellations import pair_quick_cancellations


@pytest.mark.parametrize(("salts", "most_in_a_task"), [(1, 800), (16, 400)])
def test_salting_distributes_hot_key_without_losing_pairs(
    spark, configure, salts, most_in_a_task
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    orders_df = spark.range(801).selectExpr(
        "if(id = 800, 'C1', string(id)) AS invoice_no",
        "'10' AS stock_code",
        "if(id = 800, '-2', '2') AS quantity",
        "if(id = 800, '1/8/2024 10:30', '1/8/2024 10:00') AS invoice_date",
        "'ann' AS customer_id",
        "TIMESTAMP '2024-01-08 11:00:00Z' AS file_hour",
    )
    pairs_df = pair_quick_cancellations(orders_df, salts=salts)
    matches = pairs_df.select("sale_invoice_no", spark_partition_id()).collect()
    sale_invoices, partition_ids = zip(*matches)
    assert sorted(map(int, sale_invoices)) == list(range(800))
    assert max(map(partition_ids.count, set(partition_ids))) <= most_in_a_task
