WITH used AS (
    SELECT 'products' AS dimension, stock_code AS key_value, count(*) AS line_count
    FROM orders_raw
    GROUP BY stock_code
    UNION ALL
    SELECT 'customers', customer_id, count(*) FROM orders_raw GROUP BY customer_id
),
known AS (
    SELECT 'products' AS dimension, stock_code AS key_value FROM products
    UNION
    SELECT 'customers', customer_id FROM customers
)
SELECT orphan.dimension, orphan.key_value, min(known.key_value) AS suggested_key, line_count
FROM (SELECT * FROM used ANTI JOIN known USING (dimension, key_value)) AS orphan
JOIN known
    ON known.dimension = orphan.dimension
    AND regexp_replace(upper(trim(known.key_value, ' ')), '\.0$', '')
        = regexp_replace(upper(trim(orphan.key_value, ' ')), '\.0$', '')
GROUP BY ALL
HAVING count(*) = 1
