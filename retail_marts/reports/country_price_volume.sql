SELECT
    country,
    stock_code,
    avg(unit_price) AS average_unit_price,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM lines
WHERE description IS NOT NULL
GROUP BY country, stock_code
