-- Read through CSV
WITH versions AS (
    SELECT row_number() OVER (ORDER BY max(file_hour))::INTEGER AS version, max(file_hour) AS as_of
    FROM order_lines
    GROUP BY date_trunc('quarter', file_hour)
),
arrived AS (SELECT * FROM versions JOIN order_lines ON file_hour <= as_of),
priced AS (
    SELECT *, quantity * unit_price::DECIMAL(24, 8) AS amount
    FROM arrived LEFT JOIN products USING (stock_code)
),
located AS (SELECT * FROM priced LEFT JOIN customers USING (customer_id))
SELECT
    version,
    as_of,
    'country_revenue' AS report,
    country,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_revenue
FROM located
GROUP BY version, as_of, country
UNION ALL BY NAME
SELECT
    version,
    as_of,
    'country_avg_transaction' AS report,
    country,
    round(sum(amount), 2)::DOUBLE / count(DISTINCT invoice_no) FILTER (amount IS NOT NULL)
        AS avg_transaction_value
FROM located
WHERE invoice_no IS NOT NULL
GROUP BY version, as_of, country
UNION ALL BY NAME
SELECT
    version,
    as_of,
    'monthly_top_prices' AS report,
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    stock_code,
    unit_price,
    row_number() OVER (
        PARTITION BY version, year, month ORDER BY unit_price DESC NULLS LAST, stock_code NULLS LAST
    )::INTEGER AS rank
FROM priced
QUALIFY rank <= 3
