SELECT
    stock_code,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    count(DISTINCT customer_id) FILTER (quantity < 0) AS returning_customers
FROM order_lines
WHERE stock_code IS NOT NULL AND quantity <> 0
GROUP BY stock_code
