WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS buyers
    FROM (
        SELECT DISTINCT stock_code, customer_id
        FROM order_lines
        WHERE quantity > 0 AND customer_id IS NOT NULL
    )
    QUALIFY buyers >= 10
)
SELECT
    a.stock_code AS stock_code_a,
    b.stock_code AS stock_code_b,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM buyers AS a JOIN buyers AS b ON a.customer_id = b.customer_id AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.buyers, b.buyers
HAVING 10 * count(*) >= 3 * (a.buyers + b.buyers - count(*))
