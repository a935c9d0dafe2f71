WITH earners AS (
    SELECT stock_code, round(sum(amount), 2) AS earned
    FROM priced_lines
    GROUP BY stock_code
    HAVING earned > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS rank,
        sum(earned) OVER best_first AS so_far,
        sum(earned) OVER () AS total
    FROM earners
    WINDOW best_first AS (ORDER BY earned DESC, stock_code)
)
SELECT
    stock_code,
    earned::DOUBLE AS revenue,
    rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - earned < 0.80 * total THEN 'A'
        WHEN so_far - earned < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
