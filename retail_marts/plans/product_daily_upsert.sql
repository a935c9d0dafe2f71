SELECT stock_code, description, unit_price
FROM current_products
