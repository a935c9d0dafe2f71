SELECT order_lines.*, description, unit_price
FROM order_lines JOIN unvalidated_products USING (stock_code)
