WITH repeated AS (
    SELECT
        'products' AS dimension,
        stock_code AS key_value,
        count(*) AS row_count,
        count(DISTINCT unit_price) AS distinct_values,
        (SELECT count(*) FROM orders_raw WHERE stock_code = products.stock_code) AS order_lines
    FROM products
    GROUP BY stock_code
    UNION ALL
    SELECT
        'customers',
        customer_id,
        count(*),
        count(DISTINCT country),
        (SELECT count(*) FROM orders_raw WHERE customer_id = customers.customer_id)
    FROM customers
    GROUP BY customer_id
)
SELECT *, order_lines * (row_count - 1) AS extra_lines
FROM repeated
WHERE row_count > 1
