SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    country,
    count(*) AS line_count,
    count(*) - count(unit_price) AS unpriced_lines,
    round(coalesce(sum(quantity * unit_price::DECIMAL(24, 8)), 0), 2)::DOUBLE AS revenue
FROM order_lines AS line
ASOF LEFT JOIN product_steps AS product
    ON product.stock_code = line.stock_code AND product.since <= invoice_date::DATE
ASOF LEFT JOIN customer_steps AS customer
    ON customer.customer_id = line.customer_id AND customer.since <= invoice_date::DATE
WHERE invoice_date IS NOT NULL
GROUP BY ALL
