SELECT order_lines.*, description, unit_price
FROM order_lines LEFT JOIN unvalidated_products USING (stock_code)
