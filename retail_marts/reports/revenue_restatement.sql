WITH old AS (SELECT country, round(sum(amount), 2) AS total FROM lines GROUP BY country),
new AS (
    SELECT country, round(sum(quantity * unit_price::DECIMAL(24, 8)), 2) AS total
    FROM order_lines
    LEFT JOIN current_products USING (stock_code)
    LEFT JOIN current_customers USING (customer_id)
    GROUP BY country
)
SELECT
    coalesce(old.country, new.country) AS country,
    coalesce(old.total, 0)::DOUBLE AS revenue_before,
    coalesce(new.total, 0)::DOUBLE AS revenue_after,
    (coalesce(new.total, 0) - coalesce(old.total, 0))::DOUBLE AS difference
FROM old FULL JOIN new ON old.country IS NOT DISTINCT FROM new.country
