WITH RECURSIVE links AS (
    SELECT a, b FROM joint_purchases WHERE 10 * shared >= baskets_a + baskets_b - shared
),
reaches (stock_code, other) AS (
    SELECT stock_code, stock_code FROM basket_counts
    UNION
    SELECT stock_code, b FROM reaches JOIN links ON a = other
)
SELECT stock_code, min(other) AS family_code, count(*) OVER (PARTITION BY min(other)) AS family_size
FROM reaches
GROUP BY stock_code
