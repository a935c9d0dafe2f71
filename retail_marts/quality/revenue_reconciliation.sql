WITH accounted AS (
    SELECT
        any_value(invoice_date) AS invoice_date,
        CASE
            WHEN any_value(quantity) IS NULL THEN 'no_quantity'
            WHEN bool_or(stock_code IN (SELECT stock_code FROM products_raw)) IS NOT TRUE
                THEN 'missing_product'
            WHEN count(description) = 0 THEN 'rejected_product'
            WHEN count(unit_price) = 0 THEN 'no_price'
            WHEN count(*) > 1 THEN 'multiplied'
            ELSE 'priced'
        END AS status,
        sum(quantity * unit_price::DECIMAL(24, 8)) AS amount
    FROM (SELECT *, row_number() OVER () AS line FROM order_lines)
    LEFT JOIN products USING (stock_code)
    LEFT JOIN customers USING (customer_id)
    GROUP BY line
)
SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    status,
    count(*) AS row_count,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM accounted
GROUP BY ALL
