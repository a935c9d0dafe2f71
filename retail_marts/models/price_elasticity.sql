SELECT
    line.stock_code,
    count(*) AS line_count,
    count(DISTINCT unit_price) AS price_count,
    round(regr_slope(ln(quantity), ln(unit_price)), 6) AS elasticity,
    round(regr_intercept(ln(quantity), ln(unit_price)), 6) AS intercept
FROM order_lines AS line
ASOF JOIN product_steps AS product
    ON product.stock_code = line.stock_code AND product.since <= invoice_date::DATE
WHERE quantity > 0 AND unit_price > 0
GROUP BY line.stock_code
HAVING line_count >= 20 AND price_count >= 2
