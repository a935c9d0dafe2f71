SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code)::INTEGER AS rank,
    stock_code,
    revenue,
    revenue / sum(revenue) OVER (PARTITION BY country) AS revenue_share
FROM (
    SELECT country, stock_code, round(sum(amount), 2)::DOUBLE AS revenue
    FROM lines
    GROUP BY country, stock_code
)
WHERE revenue > 0
QUALIFY rank <= 10
