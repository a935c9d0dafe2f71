SELECT
    CASE grouping(country, year, month)
        WHEN 0 THEN 'country_month'
        WHEN 1 THEN 'country_year'
        WHEN 3 THEN 'country'
        WHEN 4 THEN 'month'
        WHEN 5 THEN 'year'
        ELSE 'total'
    END AS grain,
    country,
    year,
    month,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month FROM lines
)
GROUP BY ROLLUP (country), ROLLUP (year, month)
HAVING count(*) > 0
