WITH RECURSIVE links AS (
    SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share, count(DISTINCT a) OVER () AS n
    FROM joint_purchases
),
scores (step, stock_code, link_count, score) AS (
    SELECT 0, a, count(*), 1 / n FROM links GROUP BY a, n
    UNION ALL
    SELECT step + 1, b, count(*), 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON a = stock_code
    WHERE step < 20
    GROUP BY step, b, n
)
SELECT stock_code, link_count, score FROM scores WHERE step = 20
