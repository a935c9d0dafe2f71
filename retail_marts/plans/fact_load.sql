-- Read through CSV
SELECT
    'country_revenue' AS report,
    country,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_revenue
FROM lines
GROUP BY country
UNION ALL BY NAME
SELECT
    'price_volume' AS report,
    stock_code,
    avg(unit_price) AS average_unit_price,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM order_lines JOIN products USING (stock_code)
GROUP BY stock_code
UNION ALL BY NAME
SELECT
    'monthly_top_prices' AS report,
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    stock_code,
    unit_price,
    row_number() OVER (
        PARTITION BY year, month ORDER BY unit_price DESC NULLS LAST, stock_code NULLS LAST
    )::INTEGER AS rank
FROM priced_lines
QUALIFY rank <= 3
