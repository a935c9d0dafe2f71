SELECT stock_code, description, unit_price
FROM unvalidated_products
