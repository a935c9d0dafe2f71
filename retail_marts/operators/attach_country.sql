SELECT order_lines.*, country
FROM order_lines LEFT JOIN customers_raw USING (customer_id)
