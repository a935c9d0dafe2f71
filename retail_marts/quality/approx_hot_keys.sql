SELECT column_name, key_value, count(*) AS estimated_lines
FROM orders_raw UNPIVOT (key_value FOR column_name IN (stock_code, customer_id))
GROUP BY column_name, key_value
HAVING estimated_lines > 0.005 * (SELECT count(*) FROM orders_raw)
