WITH points AS (
    SELECT round(avg(unit_price), 6) AS x, sum(quantity)::DOUBLE AS y
    FROM order_lines JOIN products USING (stock_code)
    GROUP BY stock_code
    HAVING x IS NOT NULL AND y IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM points
)
SELECT
    count(*) AS product_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked
