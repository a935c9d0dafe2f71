SELECT
    stock_code,
    avg(unit_price) AS average_unit_price,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM order_lines JOIN unvalidated_products USING (stock_code)
GROUP BY stock_code
