WITH verdicts AS (
    SELECT 'orders_raw' AS table_name, failed FROM order_verdicts
    UNION ALL
    SELECT
        'products_raw',
        concat_ws(
            ',',
            if(regexp_matches(stock_code, '^[0-9]'), NULL, 'stock_code'),
            if(description IS NULL, 'description', NULL)
        )
    FROM products_raw
    UNION ALL
    SELECT
        'customers_raw',
        concat_ws(
            ',', if(customer_id IS NULL, 'customer_id', NULL), if(country IS NULL, 'country', NULL)
        )
    FROM customers_raw
)
SELECT table_name, failed AS failed_rules, count(*) AS row_count
FROM verdicts
WHERE failed <> ''
GROUP BY ALL
