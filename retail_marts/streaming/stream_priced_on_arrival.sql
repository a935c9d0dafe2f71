SELECT
    file_hour::DATE AS arrival_date,
    count(*) AS line_count,
    count(*) - count(unit_price) AS unpriced_lines,
    round(coalesce(sum(quantity * unit_price::DECIMAL(24, 8)), 0), 2)::DOUBLE AS revenue
FROM order_lines AS line
ASOF LEFT JOIN product_steps AS product
    ON product.stock_code = line.stock_code AND product.since <= file_hour::DATE
GROUP BY ALL
